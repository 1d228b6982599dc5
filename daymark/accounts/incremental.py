"""Incremental ingestion of accounts added since the last run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymark.sinks.tables import AppendTable
from daymark.sources.tables import SCHEMAS, USERS, check_schema

log = logging.getLogger(__name__)


class AccountIngest:
    """Replicate the accounts table using its increasing primary key as a high-water mark.

    The bookmark is committed atomically with the rows, so an interrupted run never loses or
    duplicates data. Registration timestamps are not used, so late-arriving and undated rows are
    ingested normally.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType(list(SCHEMAS[USERS])).add("run_no", "integer")
        self._table = AppendTable(spark, folder, schema)

    def read(self) -> DataFrame:
        """Return all ingested rows, each with the ``run_no`` of the run that loaded it."""
        return self._table.read()

    def run(self, source: DataFrame) -> None:
        """Append rows with ids above the bookmark. The id filters are pushed down to the source."""
        bookmark = self._table.bookmark or {"run_no": 0, "last_id": None}
        run_no = bookmark["run_no"] + 1
        last_id = bookmark["last_id"]
        new_rows = check_schema(source, SCHEMAS[USERS], USERS)
        if last_id is not None:
            new_rows = new_rows.where(F.col("id") > last_id)
        max_id = new_rows.agg(F.max("id")).first()[0]
        if max_id is None:
            log.info("run %d found no account above id %s", run_no, last_id)
            self._table.append(None, {"run_no": run_no, "last_id": last_id})
            return
        # The upper bound defers rows inserted concurrently into a live source to the next run.
        batch = new_rows.where(F.col("id") <= max_id).withColumn(
            "run_no", F.lit(run_no)
        )
        self._table.append(batch, {"run_no": run_no, "last_id": max_id})
        self._table.compact(order=["id"])
        log.info("run %d ingested the accounts up to id %d", run_no, max_id)
