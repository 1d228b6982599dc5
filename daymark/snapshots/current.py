"""The latest known state of every key/value row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.sinks.tables import KeyedTable

_SCHEMA = "meta_id bigint, meta_name string, meta_value string, first_seen timestamp, last_seen timestamp"
_UPSERT_EXPRS = {
    "meta_name": "if(new.last_seen > old.last_seen, new.meta_name, old.meta_name)",
    "meta_value": "if(new.last_seen > old.last_seen, new.meta_value, old.meta_value)",
    "first_seen": "least(old.first_seen, new.first_seen)",
    "last_seen": "greatest(old.last_seen, new.last_seen)",
}


class CurrentState:
    """Current-state table keyed by ``meta_id``, with idempotent, order-independent upserts.

    Rows deleted from the source are retained.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, ["meta_id"])

    def load(self, snapshots: DataFrame) -> None:
        """Upsert snapshot rows. Only newer rows overwrite a name or value, including with null."""
        latest_df = snapshots.groupBy("meta_id").agg(
            F.expr("max_by(struct(meta_name, meta_value), modified_at) AS latest"),
            F.expr("min(modified_at) AS first_seen"),
            F.expr("max(modified_at) AS last_seen"),
        )
        self._table.merge(latest_df.select("*", "latest.*"), _UPSERT_EXPRS)

    def read(self) -> DataFrame:
        """Return all known rows with an ``in_latest_run`` flag."""
        df = self._table.read()
        latest_run_ts = df.agg(F.max("last_seen")).scalar()
        return df.withColumn("in_latest_run", F.col("last_seen") == latest_run_ts)
