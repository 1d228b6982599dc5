"""Pipeline that filters, deduplicates, mixes and tokenizes a raw corpus for training.

Each stage consumes the full output of the previous one. Its result is materialized in the shared
work directory and read back, so losing an executor only reruns tasks of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import bpe
from daymark.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_labels
from daymark.llm.fuzzy_lines import drop_repeated_lines
from daymark.llm.near_duplicates import drop_near_duplicates
from daymark.llm.queries import (
    BYTE_TOKENIZER,
    assess_quality_with_labels,
    apply_production_mix,
    with_bpe_digests,
)
from daymark.llm.vocabulary import read_tokenizer
from daymark.sinks.results import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or dissimilar to those labelled good.

    Null and empty texts are dropped. Each row is evaluated only on its full text, so duplicate rows
    and nulls in other columns get no special handling. Extra columns are dropped, as in every
    stage, and empty input produces empty output.
    """
    assessed_docs = assess_quality_with_labels(docs, read_labels(spark, sf_dir))
    return assessed_docs.where("kept").select(*DOCUMENT_COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line in each group of near-duplicate lines and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and blank texts pass through unchanged,
    duplicate rows are treated identically, and lines from rows with a null id are ordered last.
    """
    return (
        drop_repeated_lines(docs)
        .where(r"n_dropped_lines = 0 OR text RLIKE r'\S'")
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity 0.8).

    Texts without words are not clustered and are retained. Duplicate rows are kept once, and rows
    with an id take precedence over rows with a null id.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to meet the production targets for source, language and topic.

    A null source or language is treated as its own category. Texts without words are never sampled,
    and duplicate rows are included or excluded together.
    """
    return apply_production_mix(docs).where("kept").select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` and hash the ids and decoded text. Null text has no tokens."""
    return with_bpe_digests(bpe.round_trip(docs, read_tokenizer(BYTE_TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
