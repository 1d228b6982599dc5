"""Parquet tables with atomic overwrite, append and upsert operations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymark.sinks.commit_log import open_table_log
from daymark.sinks.results import write_parquet
from daymark.sinks.workspace import unique_name
from daymark.sources import files

RowFilter = Callable[[DataFrame], DataFrame]


class CommittedTable:
    """A table made up of Parquet folders (parts) tracked in a commit log.

    A load writes a new part and then commits the updated part list. Reads have snapshot isolation:
    uncommitted parts are invisible, and a DataFrame from ``read`` is unaffected by later commits.
    Input is matched to the schema by column name, and extra columns are dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._log = open_table_log(spark, folder)

    @property
    def parts(self) -> list[str]:
        """The names of the folders that make up the table, oldest first."""
        return self._log.state.get("parts", [])

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._scan(self.parts, self.schema)

    def read_matching(self, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``source_df`` on ``keys``, using a semi join.

        Pass a file-backed DataFrame so that Spark knows its size. If it is small enough to
        broadcast, the table is scanned without a shuffle.
        """
        return self.read().join(source_df.select(*keys), list(keys), "semi")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit([self._write(df.to(self.schema))])

    def size_of(self, parts: Sequence[str]) -> int:
        """Return the total size of ``parts`` in bytes, without opening any files."""
        return sum(
            files.size_in_bytes(self.spark, f"{self.folder}/{part}") for part in parts
        )

    def unused_folders(self) -> list[str]:
        """List superseded, staged and orphaned parts, safe to purge while the table is idle."""
        names = files.list_names(self.spark, self.folder)
        unused = [
            name
            for name in names
            if name.startswith("part_") and name not in self.parts
        ]
        return [f"{self.folder}/{name}" for name in unused]

    def _settled_and_recent(self) -> tuple[list[str], list[str]]:
        """Split the parts into older ones to retain and two or more recent ones to compact.

        A part is retained while it is larger than all newer parts combined, so frequent small
        loads do not trigger a full rewrite of a large table.
        """
        sizes = [
            files.size_in_bytes(self.spark, f"{self.folder}/{part}")
            for part in self.parts
        ]
        split_idx = 0
        while split_idx < len(sizes) - 2 and sizes[split_idx] > sum(
            sizes[split_idx + 1 :]
        ):
            split_idx += 1
        return self.parts[:split_idx], self.parts[split_idx:]

    def _write(self, df: DataFrame) -> str:
        part = unique_name(f"part_{self._log.version + 1}")
        write_parquet(df, f"{self.folder}/{part}")
        return part

    def _commit(self, parts: list[str], **state: Any) -> None:
        self._log.commit(parts=parts, schema=self.schema.jsonValue(), **state)

    def _scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )


@dataclass(frozen=True)
class StagedPart:
    """A written but uncommitted part, with its ``rows`` read back from storage."""

    part: str
    rows: DataFrame


class AppendTable(CommittedTable):
    """An append-only table with a source bookmark that is committed atomically with the data."""

    @property
    def bookmark(self) -> Any:
        """The source position recorded by the last load, or None."""
        return self._log.state.get("bookmark")

    def draft(self, df: DataFrame) -> StagedPart:
        """Stage ``df`` for a later ``append``, so it can be reused without being written twice."""
        part = self._write(df.to(self.schema))
        return StagedPart(part, self._scan([part], self.schema))

    def append(
        self, batch: DataFrame | StagedPart | None, bookmark: Any = None
    ) -> None:
        """Atomically append ``batch``, if given, and store the ``bookmark``."""
        if isinstance(batch, StagedPart):
            new_parts = [batch.part]
        else:
            new_parts = [] if batch is None else [self._write(batch.to(self.schema))]
        self._commit(self.parts + new_parts, bookmark=bookmark)

    def compact(self, order: Sequence[str], max_parts: int = 64) -> None:
        """Compact the recent parts into one sorted part if the table exceeds ``max_parts``."""
        if len(self.parts) > max_parts:
            retained, to_compact = self._settled_and_recent()
            self._commit(
                [
                    *retained,
                    self._write(self._scan(to_compact, self.schema).orderBy(*order)),
                ]
            )


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key. Keys must be non-null and unique within a load.

    The first part is the base and each later part is a delta, so a load writes only changed rows.
    When there are more than ``max_parts`` parts, the recent ones are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the current rows by merging the base with the latest change for each key."""
        return self._current(lambda df: df)

    def read_matching(self, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``source_df`` on ``keys``.

        Parts are filtered before they are merged, so ``keys`` must be key columns of the table.
        """
        return self._current(
            lambda df: df.join(source_df.select(*keys), list(keys), "semi")
        )

    def draft(self, df: DataFrame) -> StagedPart:
        """Stage ``df`` for the next ``upsert``, so it can be reused without being written twice.

        Extra columns are kept in the staged rows but never appear in the table.
        """
        extra_fields = (
            field for field in df.schema if field.name not in self.schema.names
        )
        schema = StructType([*self.schema, *extra_fields])
        part = self._write_changes(df.to(schema))
        return StagedPart(part, self._scan([part], schema))

    def upsert(self, batch: DataFrame | StagedPart) -> None:
        """Insert rows with new keys and replace existing rows with matching keys."""
        part = (
            batch.part
            if isinstance(batch, StagedPart)
            else self._write_changes(batch.to(self.schema))
        )
        self._commit([*self.parts, part], keys=self.keys)
        if len(self.parts) > self.max_parts:
            retained, to_compact = self._settled_and_recent()
            merged_df = self._latest_changes(to_compact) if retained else self.read()
            self._commit([*retained, self._write(merged_df.hint("rebalance"))])

    def merge(self, source_df: DataFrame, when_matched: Mapping[str, str]) -> None:
        """Insert rows with new keys and update existing rows with matching keys.

        ``when_matched`` maps each column to update to a SQL expression over ``old`` and ``new``,
        as in ``{"day": "least(old.day, new.day)"}``; other columns keep their stored value.
        """
        if not self.parts:
            self.upsert(source_df)
            return
        merge_exprs = {
            name: f"if(old._known, {when_matched.get(name, f'old.{name}')}, new.{name})"
            for name in self.schema.names
            if name not in self.keys
        }
        is_unchanged = " AND ".join(
            f"{expr} <=> old.{name}" for name, expr in merge_exprs.items()
        )
        staged_df = self._scan([self._write(source_df.to(self.schema))], self.schema)
        target_df = self.read_matching(staged_df, self.keys).withColumn(
            "_known", F.lit(True)
        )
        self.upsert(
            staged_df.alias("new")
            .join(target_df.alias("old"), self.keys, "left")
            .where(f"old._known IS NULL OR NOT ({is_unchanged})")
            .selectExpr(
                *self.keys, *(f"{expr} AS {name}" for name, expr in merge_exprs.items())
            )
        )

    def _write_changes(self, df: DataFrame) -> str:
        return self._write(
            df.withColumn("_version", F.lit(self._log.version + 1).cast("long"))
        )

    def _current(self, row_filter: RowFilter) -> DataFrame:
        base_df = row_filter(self._scan(self.parts[:1], self.schema))
        delta_parts = self.parts[1:]
        if not delta_parts:
            return base_df
        unchanged_df = base_df.join(
            row_filter(self._scan(delta_parts, self.schema)), self.keys, "anti"
        )
        return (
            self._latest_changes(delta_parts, row_filter)
            .drop("_version")
            .unionByName(unchanged_df)
        )

    def _latest_changes(
        self, parts: Sequence[str], row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key across the given delta parts.

        Each window partition holds at most one row per part.
        """
        changes_df = row_filter(
            self._scan(parts, StructType(list(self.schema)).add("_version", "long"))
        )
        if len(parts) == 1:
            return changes_df
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            changes_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )


def open_table(spark: SparkSession, folder: str) -> CommittedTable:
    """Open an existing table using the schema and keys recorded in its commit log."""
    state = open_table_log(spark, folder).state
    if "parts" not in state:
        raise FileNotFoundError(f"{folder} holds no stored table")
    schema = StructType.fromJson(state["schema"])
    if "keys" in state:
        return KeyedTable(spark, folder, schema, state["keys"])
    return CommittedTable(spark, folder, schema)
