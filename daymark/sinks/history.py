"""A catalog-registered history of timestamped snapshots of a source table."""

import logging
import re
from collections import Counter
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymark.functions.days import utc_date, within_days
from daymark.functions.quoting import text_literal
from daymark.sinks.catalog import TableLocation, register_table
from daymark.sinks.commit_log import open_table_log
from daymark.sinks.drift import SAME, compare_schemas, conform
from daymark.sinks.own_folders import discard, make_own_folder
from daymark.sinks.results import rebalance_by, save, write_parquet
from daymark.sources import files

log = logging.getLogger(__name__)

TIMESTAMP_COL = "modified_at"
SNAPSHOT_DATE_COL = "snapshot_date"
COPIES_COL = "copies"
_LOAD_ID_COL = "load_id"


def clustered_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by UTC date for a partitioned write. A single snapshot can skip this shuffle."""
    return rebalance_by(df, utc_date(TIMESTAMP_COL))


def filter_by_date_range(snapshots: DataFrame, first: date, last: date) -> DataFrame:
    """Filter snapshots to a UTC date range, with partition pruning if partitioned by date."""
    df = snapshots.where(within_days(TIMESTAMP_COL, first, last))
    return (
        df.where(F.col(SNAPSHOT_DATE_COL).between(first, last))
        if SNAPSHOT_DATE_COL in df.columns
        else df
    )


def list_partition_dates(snapshots: DataFrame) -> list[date]:
    """Return partition dates from file paths alone, or an empty list if not partitioned by date."""
    matches = (
        re.search(rf"/{SNAPSHOT_DATE_COL}=([0-9-]{{10}})/[^/]*$", file)
        for file in snapshots.inputFiles()
    )
    days = {match and match[1] for match in matches}
    if None in days or SNAPSHOT_DATE_COL not in snapshots.columns:
        return []
    return sorted(map(date.fromisoformat, days))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read a history's committed rows, including ``snapshot_date``, without using the catalog."""
    state = open_table_log(spark, folder).state
    reader = spark.read.schema(
        _with_partition_columns(StructType.fromJson(state["schema"]))
    )
    partition_paths = (f"{folder}/{partition}" for partition in state["partitions"])
    return (
        reader.option("basePath", folder).parquet(*partition_paths).drop(_LOAD_ID_COL)
    )


class SnapshotHistory:
    """An external Parquet table of timestamped rows, partitioned by load ID and UTC snapshot date.

    Each load writes to its own folder, commits the list of active partitions and syncs the catalog
    with that list. Readers therefore never see a partially written snapshot, and opening the
    history repairs an empty or stale catalog. Read it by table name or with ``read_history``.
    Reading the folder as plain Parquet matches the table only when there are no
    ``unused_folders``.

    ``schema`` describes the timestamped rows. It is ignored once the first load is committed.
    """

    def __init__(
        self, spark: SparkSession, location: TableLocation, schema: StructType
    ) -> None:
        self.spark = spark
        self.location = location
        self._log = open_table_log(spark, location.folder)
        if self.is_new:
            _require_no_other_table(spark, location.folder)
        else:
            schema = StructType.fromJson(self._log.state["schema"])
        register_table(
            spark,
            location,
            _with_partition_columns(schema),
            _LOAD_ID_COL,
            SNAPSHOT_DATE_COL,
        )
        self.schema = self.read().drop(SNAPSHOT_DATE_COL).schema
        if not self.is_new:
            self._update_catalog()

    @classmethod
    def create(
        cls,
        location: TableLocation,
        df: DataFrame,
        validate: Callable[[DataFrame], None],
    ) -> "SnapshotHistory":
        """Create a history from ``df``, registering it once the written data passes validation."""
        spark, folder = df.sparkSession, location.folder
        commit_log = open_table_log(spark, folder)
        if commit_log.version or spark.catalog.tableExists(location.name):
            raise FileExistsError(
                f"{location.name} or a history in {folder} exists already"
            )
        _require_no_other_table(spark, folder)
        load_dir = make_own_folder(spark, folder, f"{_LOAD_ID_COL}=v1")
        validate(
            save(
                df.withColumn(SNAPSHOT_DATE_COL, utc_date(TIMESTAMP_COL)),
                f"{folder}/{load_dir}",
                partition_by=SNAPSHOT_DATE_COL,
            )
        )
        partitions = _list_load_partitions(spark, folder, load_dir)
        commit_log.commit(schema=df.schema.jsonValue(), partitions=partitions)
        return cls(spark, location, df.schema)

    @property
    def is_new(self) -> bool:
        """Whether no load has been committed yet."""
        return self._log.version == 0

    def read(self) -> DataFrame:
        """Read the full history through the catalog, including ``snapshot_date``."""
        return self.spark.table(self.location.name).drop(_LOAD_ID_COL)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given days. Partition pruning avoids listing or opening any other files."""
        return self.read().where(F.col(SNAPSHOT_DATE_COL).isin(list(days)))

    def append(self, df: DataFrame, token: str | None = None) -> bool:
        """Append timestamped rows and return True.

        Skip the load and return False if its idempotency ``token`` is already committed.
        """
        if token in self._tokens:
            log.info("%s already holds the load %s", self.location.name, token)
            return False
        self._commit(self._partitions + self._write(df), token)
        return True

    def replace_days(
        self,
        days: Collection[date],
        df: DataFrame | None = None,
        token: str | None = None,
    ) -> None:
        """Replace only the partitions for ``days`` with ``df``, or drop them if ``df`` is None.

        A later ``append`` with the same ``token`` is a no-op.
        """
        date_suffixes = tuple(f"/{SNAPSHOT_DATE_COL}={day}" for day in days)
        new_partitions = [] if df is None else self._write(df)
        if not all(partition.endswith(date_suffixes) for partition in new_partitions):
            raise ValueError("the new rows must lie on the days that they replace")
        self._commit(
            [p for p in self._partitions if not p.endswith(date_suffixes)]
            + new_partitions,
            token,
        )

    def compact(self, max_loads: int = 64) -> None:
        """Compact days fragmented across more than ``max_loads`` loads into a single load."""
        loads_per_day = Counter(
            partition.rpartition("=")[2] for partition in self._partitions
        )
        days = [
            date.fromisoformat(day) for day, n in loads_per_day.items() if n > max_loads
        ]
        if days:
            self.replace_days(days, clustered_by_day(self.read_days(days)))

    def unused_folders(self) -> list[str]:
        """List unreferenced partitions and orphaned loads, safe to purge when no job is running."""
        root = self.location.folder
        active_partitions = set(self._partitions)
        load_dirs = [
            name
            for name in files.list_names(self.spark, root)
            if name.startswith(_LOAD_ID_COL)
        ]
        unused = []
        for load_dir in load_dirs:
            partitions = _list_load_partitions(self.spark, root, load_dir)
            unused += (
                [load_dir]
                if active_partitions.isdisjoint(partitions)
                else sorted(set(partitions) - active_partitions)
            )
        return [f"{root}/{folder}" for folder in unused]

    def free_space(self) -> list[str]:
        """Delete unused folders written by this process and return those left by earlier ones."""
        remaining = [
            folder
            for folder in self.unused_folders()
            if not discard(self.spark, folder)
        ]
        if remaining:
            log.warning(
                "%d unused folders of %s await a purge",
                len(remaining),
                self.location.name,
            )
        return remaining

    @property
    def _partitions(self) -> list[str]:
        return self._log.state.get("partitions", [])

    @property
    def _tokens(self) -> list[str]:
        return self._log.state.get("tokens", [])

    def _write(self, df: DataFrame) -> list[str]:
        df = df.drop(SNAPSHOT_DATE_COL)
        folder = self.location.folder
        if COPIES_COL in self.schema.names and COPIES_COL not in df.columns:
            df = df.withColumn(COPIES_COL, F.lit(1).cast("bigint"))
        for column, drift in compare_schemas(self.schema, df.schema).items():
            if drift != SAME:
                log.warning(
                    "schema drift in %s: %s is %s", self.location.name, column, drift
                )
        load_dir = make_own_folder(
            self.spark, folder, f"{_LOAD_ID_COL}=v{self._log.version + 1}"
        )
        output_df = conform(df, self.schema).withColumn(
            SNAPSHOT_DATE_COL, utc_date(TIMESTAMP_COL)
        )
        write_parquet(output_df, f"{folder}/{load_dir}", partition_by=SNAPSHOT_DATE_COL)
        return _list_load_partitions(self.spark, folder, load_dir)

    def _commit(self, partitions: list[str], token: str | None) -> None:
        tokens = sorted({*self._tokens, token} - {None})
        self._log.commit(
            schema=self.schema.jsonValue(), partitions=partitions, tokens=tokens
        )
        self._update_catalog()

    def _update_catalog(self) -> None:
        table = self.location.name
        committed = set(self._partitions)
        registered = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        if committed - registered:
            self.spark.sql(
                f"ALTER TABLE {table} ADD {' '.join(map(_format_partition_spec, committed - registered))}"
            )
        if registered - committed:
            self.spark.sql(
                f"ALTER TABLE {table} DROP {', '.join(map(_format_partition_spec, registered - committed))}"
            )


def _list_load_partitions(spark: SparkSession, folder: str, load_dir: str) -> list[str]:
    names = files.list_names(spark, f"{folder}/{load_dir}")
    return [
        f"{load_dir}/{name}" for name in names if name.startswith(SNAPSHOT_DATE_COL)
    ]


def _require_no_other_table(spark: SparkSession, folder: str) -> None:
    names = files.list_names(spark, folder) if files.exists(spark, folder) else []
    if not all(name.startswith(("_", ".", _LOAD_ID_COL)) for name in names):
        raise ValueError(f"{folder} holds files that are not those of a history")


def _with_partition_columns(schema: StructType) -> StructType:
    return (
        StructType(list(schema))
        .add(_LOAD_ID_COL, "string")
        .add(SNAPSHOT_DATE_COL, "date")
    )


def _format_partition_spec(partition: str) -> str:
    """Format the partition path ``a=1/b=2`` as ``PARTITION (a = '1', b = '2')``."""
    pairs = (segment.split("=") for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {text_literal(value)}' for name, value in pairs)})"
