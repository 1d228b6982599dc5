"""Exact deduplication against a persistent index of all texts seen so far."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.quoting import quote_identifier, text_literal
from daymark.operators.joins import lookup_join
from daymark.session import get_shuffle_partitions
from daymark.sinks.catalog import TableLocation
from daymark.sinks.results import stage
from daymark.sources import files

_LAYOUT = "_layout.json"
_BEST_ID = "min(struct(-n_chars, doc_id IS NULL, doc_id)).doc_id"


class DigestIndex:
    """A Parquet table of ``(digest, keep_id)``, bucketed and sorted by the SHA-256 digest.

    Each batch is reduced to one row per digest, repartitioned to match the buckets and sort-merge
    joined, so neither the index nor any text is ever shuffled. Concurrent writes are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: TableLocation, buckets: int | None = None
    ) -> None:
        """Open the index at ``location``, creating it if it does not exist.

        ``buckets`` applies only to a new index and defaults to the session's shuffle partitions.
        Allow one bucket per ten million expected texts. The count is stored with the index.
        """
        self._spark, self._name = spark, location.name
        folder = files.qualify_path(spark, location.folder)
        if not files.exists(spark, f"{folder}/{_LAYOUT}"):
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            files.write_text(spark, f"{folder}/{_LAYOUT}", json.dumps(layout))
        self.buckets = int(
            json.loads(files.read_text(spark, f"{folder}/{_LAYOUT}"))["buckets"]
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(location.database)}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} (digest binary, keep_id bigint) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION {text_literal(folder)}"
        )
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {self._name} AS JSON").first()[0]
        )
        if files.qualify_path(spark, metadata["location"]) != folder:
            raise ValueError(f"{self._name} exists and is not the index at {folder}")

    def read(self) -> DataFrame:
        """Return one row per distinct text: its ``digest`` and canonical document, ``keep_id``."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not indexed, using a bucketed sort-merge anti-join."""
        return self._bucketed(df).join(self.read().hint("merge"), "digest", "anti")

    def add(self, documents: DataFrame) -> DataFrame:
        """Deduplicate a batch, index its new texts, and return a keep/drop decision for each row.

        Texts are compared with ASCII whitespace removed; null is treated as empty. An already
        indexed text retains its canonical document. Otherwise the longest original text is kept,
        with ties broken by smallest id, nulls last. The output columns are ``doc_id``, ``keep_id``,
        ``group_size`` (the number of matching rows in this batch), ``kept`` and ``text_sha256``.
        Identical rows are all counted and get the same decision. Texts are never truncated, and
        other columns are ignored.

        The operation is idempotent: adding a batch again appends nothing and returns the same
        decisions, and retrying an interrupted run completes it.
        """
        text = F.coalesce("text", F.lit(""))
        digest = F.unhex(F.sha2(F.regexp_replace(text, r"\s+", ""), 256))
        hashed = documents.select(
            "doc_id", digest.alias("digest"), F.length(text).alias("n_chars")
        )
        hashed = stage(hashed, "digests")
        groups = hashed.groupBy("digest").agg(
            F.expr(_BEST_ID).alias("best_id"), F.count("*").alias("group_size")
        )
        groups = stage(groups, "texts")
        self._append(self.unseen(groups.select("digest", "best_id")))
        resolved = self._bucketed(groups).join(self.read().hint("merge"), "digest")
        return lookup_join(hashed, resolved, "digest").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def copy_to(
        self, location: TableLocation, buckets: int | None = None
    ) -> "DigestIndex":
        """Write a compacted copy with one file per bucket instead of one per bucket and batch."""
        target = DigestIndex(self._spark, location, buckets or self.buckets)
        target._append(target.unseen(self.read()))
        return target

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, "digest")

    def _append(self, entries: DataFrame) -> None:
        entries.write.insertInto(self._name)
