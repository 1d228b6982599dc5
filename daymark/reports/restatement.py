"""Incrementally maintained daily registration counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.accounts.registrations import select_registrations
from daymark.defaults import PROVIDERS
from daymark.operators.figures import with_growth
from daymark.sinks.tables import AppendTable, KeyedTable

_KEYS = ["reg_day", "reg_platform"]


class DailyRegistrations:
    """Distinct account counts per day and provider, restated for late-arriving data.

    Distinct counts are not additive, so the counted accounts are stored alongside the aggregates.
    A load reads only the affected days. If it fails between the two table writes, the counts stay
    unchanged until a retry completes the update.
    """

    def __init__(
        self, spark: SparkSession, folder: str, providers: Sequence[str] = PROVIDERS
    ) -> None:
        self._providers = providers
        self._counted = AppendTable(
            spark, f"{folder}/counted", "reg_day date, reg_platform string, uuid string"
        )
        self._figures = KeyedTable(
            spark,
            f"{folder}/figures",
            "reg_day date, reg_platform string, accounts bigint",
            _KEYS,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current counts, unaffected by later loads."""
        return self._figures.read()

    def growth(self) -> DataFrame:
        """Return each count as ``curr``, with its growth over the previous calendar day."""
        prev_day_window = (
            Window.partitionBy("reg_platform")
            .orderBy(F.unix_date("reg_day"))
            .rangeBetween(-1, -1)
        )
        prev = F.coalesce(F.max("accounts").over(prev_day_window), F.lit(0)).alias(
            "prev"
        )
        curr = F.col("accounts").alias("curr")
        return with_growth(self.read().select("reg_platform", "reg_day", prev, curr))

    def load(self, users: DataFrame) -> None:
        """Ingest a batch of account rows. Idempotent: previously loaded rows have no effect."""
        incoming = (
            select_registrations(users, self._providers)
            .withColumnRenamed("day", "reg_day")
            .dropna()
        )
        # 32-bit epoch seconds span fewer than 25,000 days, which bounds this list.
        days = incoming.agg(F.collect_set("reg_day")).first()[0]
        is_affected_day = F.col("reg_day").isin(days)
        existing = self._counted.read().where(is_affected_day)
        # Days added to a live source after the collect above are deferred to the next load.
        new_rows = (
            incoming.where(is_affected_day)
            .distinct()
            .join(existing, incoming.columns, "anti")
        )
        self._counted.append(new_rows.sortWithinPartitions("reg_day"))
        updated_counts = (
            self._counted.read().where(is_affected_day).groupBy(*_KEYS).count()
        )
        self._figures.upsert(updated_counts.withColumnRenamed("count", "accounts"))
        self._counted.compact(order=[*_KEYS, "uuid"])


def classify_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join the new counts to the previous ones and label each inserted, restated or unchanged."""
    outcome_expr = """CASE
      WHEN first_accounts IS NULL THEN 'inserted'
      WHEN first_accounts != accounts THEN 'restated'
      ELSE 'unchanged'
    END AS outcome"""
    previous_counts = before.withColumnRenamed("accounts", "first_accounts")
    return after.join(previous_counts, _KEYS, "left").selectExpr("*", outcome_expr)
