"""Corpus table readers and column expressions shared by all operators."""

import struct
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from daymark.sinks.results import stage
from daymark.sources import files
from daymark.sources.tables import check_schema, has_table, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# ASCII whitespace characters that delimit words.
WHITE_SPACE = " \t\n\v\f\r"

# Maximum number of ids or hashes to broadcast. Above this, the texts have to be shuffled.
MAX_BROADCAST_IDS = 4_000_000

_DOCUMENTS = StructType().add("doc_id", LongType()).add("text", StringType())
_PAGES = (
    StructType()
    .add("page_id", LongType())
    .add("url", StringType())
    .add("html", StringType())
)
_SMALL_FILE_BYTES_PER_CORE = 8 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return _read_table(spark, data_dir, "documents", _DOCUMENTS)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table (``page_id``, ``url``, ``html``) from a data directory."""
    return _read_table(spark, data_dir, "pages", _PAGES)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` flags per ``doc_id``; empty if the table is missing."""
    if has_table(spark, data_dir, "labels"):
        return spark.read.parquet(table_path(data_dir, "labels"))
    return spark.range(0).selectExpr("id AS doc_id", "0 AS quality", "0 AS toxic")


def tokenize_words(text: Column) -> Column:
    """Split text on whitespace into an array of words. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def array_literal(spark: SparkSession, values: Sequence[float]) -> Column:
    """Build a single literal from a large array of doubles, transferred to the JVM in bulk.

    ``lit`` would make one Py4J call per value. An array expression would be re-evaluated for every
    lookup on a small local table, because Spark does not apply constant folding first in that case.
    """
    java_array = spark.sparkContext._gateway.new_array(spark._jvm.double, len(values))
    packed = struct.pack(f">{len(values)}d", *values)
    spark._jvm.java.nio.ByteBuffer.wrap(packed).asDoubleBuffer().get(java_array)
    return F.lit(java_array)


def document_key() -> Column:
    """Build a composite key of id and text hash, to distinguish rows with null or reused ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def deduplicate_texts(df: DataFrame, label_col: str) -> DataFrame:
    """Return one row per distinct ``text``, with the maximum ``label_col`` of its duplicates.

    Texts with a unique hash cannot have duplicates, so they skip the shuffle.
    """

    def merge_duplicates(texts_df: DataFrame) -> DataFrame:
        return texts_df.groupBy("text").agg(F.max(label_col).alias(label_col))

    df = df.select("text", label_col)
    text_hash = F.xxhash64("text")
    hash_counts = df.groupBy(text_hash.alias("repeated")).count()
    duplicate_hashes = stage(
        hash_counts.where("count > 1").select("repeated"), "repeated"
    )
    if duplicate_hashes.count() > MAX_BROADCAST_IDS:
        return merge_duplicates(df)
    duplicate_hashes = F.broadcast(duplicate_hashes)
    is_duplicate = text_hash == F.col("repeated")
    duplicates = df.join(duplicate_hashes, is_duplicate, "semi")
    return df.join(duplicate_hashes, is_duplicate, "anti").union(
        merge_duplicates(duplicates)
    )


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct and add intermediate columns without name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten ``row`` and append ``result_cols``, replacing input columns of the same name.

    The results pass through a single-row generator to block predicate pushdown. Otherwise a later
    filter on them would inline their expressions and evaluate each intermediate column many times.
    """
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    if result_cols:
        df = df.select("row", F.inline(F.array(F.struct(*result_cols))))
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table and validate its schema. Repartition a single small file to use all cores."""
    path = table_path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    df = check_schema(spark.read.parquet(path), schema, name)
    small_file_threshold = cores * _SMALL_FILE_BYTES_PER_CORE
    if (
        len(df.inputFiles()) > 1
        or files.size_in_bytes(spark, path) > small_file_threshold
    ):
        return df
    return df.repartition(cores)
