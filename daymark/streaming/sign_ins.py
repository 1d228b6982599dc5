"""Streaming jobs for device sign-ins."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.audience.contacts import ContactRegistry
from daymark.audience.pairing import build_platform_masks
from daymark.functions.contacts import contact_key, is_active
from daymark.functions.days import SECONDS_PER_DAY, is_valid_time
from daymark.operators.figures import with_growth
from daymark.operators.joins import tiled_join, lookup_join
from daymark.operators.tally import ObservedMetrics
from daymark.sinks.results import stage
from daymark.sinks.tables import AppendTable, CommittedTable, StagedPart
from daymark.streaming.job import StreamJob

_EVENT_SCHEMA = (
    "slot bigint, uuid string, at bigint, is_sign_up boolean, "
    "id bigint, reg_platform string, device_type int, salt bigint"
)
_LEDGER_SCHEMA = "device_type int, day date, contacts bigint"
_PAIR_SCHEMA = (
    "id bigint, uuid string, reg_platform string, device_type int, delay_seconds bigint"
)

# Accounts with more sign-ups are hot keys. For the rest, each sign-up is joined to every sign-in.
_HOT_KEY_SIGN_UP_THRESHOLD = 8
# A semi join on the batch's accounts may shuffle, so it only pays off above this stored/new ratio.
_STORED_PER_NEW_EVENT = 4


class PlatformUsersStream(StreamJob):
    """Count users per platform.

    Each micro-batch is merged into a ``ContactRegistry`` by a batch job. Unlike a streaming join,
    this pre-aggregates a guest account's sign-ins before the shuffle and keeps no executor state.
    Metrics are computed from a small ledger of contact counts by platform and first day. Each
    batch appends the net deltas from its changed rows to that ledger.
    """

    def start(
        self, sign_ins: DataFrame, users: DataFrame, as_of: date
    ) -> StreamingQuery:
        """Start joining a stream of sign-ins to the current accounts.

        A long-running job snapshots the accounts. An ``availableNow`` job reads them in place,
        like a batch job, so they must not change until it finishes.
        """
        registry = ContactRegistry(self.spark, f"{self.folder}/contacts")
        metrics_table = self._figures()
        ledger = AppendTable(self.spark, f"{self.folder}/ledger", _LEDGER_SCHEMA)
        active_users = users.where(is_active()).select(
            "uuid", contact_key().alias("contact"), "created_at"
        )
        accounts = (
            stage(active_users, "active_accounts")
            if self.keeps_running
            else active_users
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            joined_df = lookup_join(accounts, build_platform_masks(batch_df), "uuid")
            changes = registry.draft(registry.changes(joined_df, load_no=batch_id + 1))
            # Write the ledger first: once the registry is updated, a replay finds no changes.
            if ledger.bookmark != batch_id:
                ledger.append(_build_ledger_entries(changes.rows), batch_id)
            registry.apply(changes)
            ledger.compact(order=["device_type", "day"])
            metrics_table.replace(_aggregate_ledger(ledger.read(), as_of))

        stream_df = sign_ins.select("user_id", "device_type")
        return self._start(stream_df.writeStream.foreachBatch(process_batch))

    def read(self) -> DataFrame:
        """Return the stored metrics as of the last completed batch."""
        return self._figures().read()

    def _figures(self) -> CommittedTable:
        schema = "device_type int, prev bigint, curr bigint, growth bigint, growth_pct double"
        return CommittedTable(self.spark, f"{self.folder}/table", schema)


class ActivationStream(StreamJob):
    """Join each sign-up to the account's sign-ins that follow it within a maximum delay.

    Either side may arrive arbitrarily late, so both are retained indefinitely. They are stored in
    a table because stream-stream join state would grow unbounded on the executors and send a hot
    key to a single task. Events are bucketed into time slots at least as long as the maximum
    delay, so a batch is joined only to stored events in the same or adjacent slots.
    To handle skew, a hot key's join is split across tasks according to its number of pairs.
    """

    def start(
        self,
        sign_ups: DataFrame,
        sign_ins: DataFrame,
        max_delay_seconds: int = SECONDS_PER_DAY,
    ) -> StreamingQuery:
        """Start joining a stream of account rows to a stream of sign-ins."""
        events_table = AppendTable(self.spark, f"{self.folder}/events", _EVENT_SCHEMA)
        pairs_table = self._pairs()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Each table commits the batch ID together with its rows, so replays are idempotent.
            if events_table.bookmark != batch_id:
                staged, slots, event_count = _stage_events(batch_df, events_table)
                if pairs_table.bookmark != batch_id:
                    candidates = _read_candidate_events(
                        staged, slots, event_count, events_table
                    )
                    pairs_table.append(
                        _find_new_pairs(staged.rows, candidates, max_delay_seconds),
                        batch_id,
                    )
                events_table.append(staged, batch_id)
            events_table.compact(order=["slot", "uuid", "at"])
            pairs_table.compact(order=["id"])

        events = _union_events(
            sign_ups, sign_ins, slot_seconds=max(max_delay_seconds, SECONDS_PER_DAY)
        )
        return self._start(events.writeStream.foreachBatch(process_batch))

    def read(self) -> DataFrame:
        """Return the matched pairs from all completed batches."""
        return self._pairs().read()

    def _pairs(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/table", _PAIR_SCHEMA)


def _union_events(
    sign_ups: DataFrame, sign_ins: DataFrame, slot_seconds: int
) -> DataFrame:
    """Union both streams, drop rows with a null UUID or invalid time, and assign time slots."""
    sign_up_events = sign_ups.selectExpr(
        "uuid", "created_at AS at", "true AS is_sign_up", "id", "reg_platform"
    )
    sign_in_events = sign_ins.selectExpr(
        "user_id AS uuid", "linked_at AS at", "false AS is_sign_up", "device_type"
    )
    return (
        sign_up_events.unionByName(sign_in_events, allowMissingColumns=True)
        .where(is_valid_time("at") & F.col("uuid").isNotNull())
        .withColumn("slot", F.expr(f"at div {slot_seconds:d}"))
    )


def _stage_events(
    batch_df: DataFrame, events_table: AppendTable
) -> tuple[StagedPart, list[int], int]:
    """Stage a batch, collecting its time slots and event count during the write."""
    observation = ObservedMetrics()
    # The set is bounded, as valid times span fewer than 25,000 slots. Retries cannot change it.
    observed_df = observation.watch(
        batch_df, F.collect_set("slot").alias("slots"), F.count("*").alias("events")
    )
    sorted_df = observed_df.sortWithinPartitions("slot", "uuid")
    staged = events_table.draft(
        sorted_df.withColumn("salt", F.monotonically_increasing_id())
    )
    metrics = observation.result()
    return staged, metrics["slots"], metrics["events"]


def _read_candidate_events(
    staged: StagedPart, slots: list[int], event_count: int, events_table: AppendTable
) -> DataFrame:
    """Return a superset of the stored events that can match an event in the staged batch."""
    candidate_slots = {slot + offset for slot in slots for offset in (-1, 0, 1)}
    candidates = events_table.read().where(F.col("slot").isin(candidate_slots))
    # Skip the count if file sizes show that the whole table is already small enough.
    is_small = events_table.size_of(
        events_table.parts
    ) <= _STORED_PER_NEW_EVENT * events_table.size_of([staged.part])
    if is_small or candidates.count() <= _STORED_PER_NEW_EVENT * event_count:
        return candidates
    return stage(
        lookup_join(candidates, staged.rows.select("uuid").distinct(), "uuid", "semi"),
        "near_events",
    )


def _flag_hot_keys(events: DataFrame) -> DataFrame:
    """Flag all events of accounts above the sign-up threshold, including any hash collisions."""
    hashed_df = events.withColumn("account", F.hash("uuid"))
    counts = hashed_df.where("is_sign_up").groupBy("account").count()
    hot_keys = counts.where(f"count > {_HOT_KEY_SIGN_UP_THRESHOLD}").selectExpr(
        "account", "true AS is_crowded"
    )
    flagged_df = lookup_join(
        hashed_df, stage(hot_keys, "crowded_accounts"), "account", "left"
    )
    return flagged_df.fillna(False, ["is_crowded"]).drop("account")


def _find_new_pairs(
    batch_df: DataFrame, candidates: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Return pairs with at least one side in ``batch_df``, which must be materialized to files."""
    new_df = batch_df.selectExpr("*", "true AS is_new")
    stored_df = candidates.selectExpr("*", "false AS is_new")
    events = _flag_hot_keys(new_df.unionByName(stored_df))

    # A regular account uses a single join key, so no rows are replicated. For hot keys, a sign-up
    # joins sign-ins in the same and next slot: all of them if it is new, otherwise only new ones.
    join_keys = ["uuid", "slot", "meets_all"]
    sign_ups = (
        events.where("is_sign_up")
        .withColumn(
            "slot", F.expr("explode(if(is_crowded, array(slot, slot + 1), array(0L)))")
        )
        .withColumn("meets_all", F.expr("is_new OR NOT is_crowded"))
        .selectExpr(*join_keys, "salt", "is_new", "id", "reg_platform", "at")
    )
    fan_out_sql = "explode(if(is_new AND is_crowded, array(true, false), array(true)))"
    sign_ins = (
        events.where("NOT is_sign_up")
        .withColumn("slot", F.expr("if(is_crowded, slot, 0)"))
        .withColumn("meets_all", F.expr(fan_out_sql))
        .selectExpr(
            *join_keys,
            "salt",
            "is_new AS is_new_link",
            "device_type",
            "at AS linked_at",
        )
    )
    return (
        tiled_join(sign_ups, sign_ins, keys=join_keys)
        .where("is_new OR is_new_link")
        .selectExpr(
            "id",
            "uuid",
            "reg_platform",
            "device_type",
            "linked_at - at AS delay_seconds",
        )
        .where(F.col("delay_seconds").between(0, max_delay_seconds))
    )


def _build_ledger_entries(changes: DataFrame) -> DataFrame:
    """Compute net deltas: +1 on each changed contact's first day, -1 on its previous first day."""
    deltas_sql = "stack(2, first_day, 1, old_day, -int(is_known)) AS (day, contacts)"
    grouped_deltas = changes.selectExpr("device_type", deltas_sql).groupBy(
        "device_type", "day"
    )
    return grouped_deltas.agg(F.sum("contacts").alias("contacts")).where(
        "contacts != 0"
    )


def _aggregate_ledger(ledger: DataFrame, as_of: date) -> DataFrame:
    prev_total = F.sum(
        F.when(F.col("day") < as_of, F.col("contacts")).otherwise(0)
    ).alias("prev")
    return with_growth(
        ledger.groupBy("device_type").agg(prev_total, F.sum("contacts").alias("curr"))
    )
