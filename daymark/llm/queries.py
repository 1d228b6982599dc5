"""Queries that run each operator on a full table in a data directory, with production settings.

For large outputs, such as token ids or archives, the query returns digests that can be compared
between runs. Files are written to ``output``, which defaults to the shared work folder.
"""

import os
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.defaults import RUN_TIME
from daymark.llm import bpe
from daymark.llm.capture_index import read_capture_index, write_capture_index
from daymark.llm.corpus import read_documents, read_labels, read_pages
from daymark.llm.digest_index import DigestIndex
from daymark.llm.fuzzy_lines import drop_repeated_lines
from daymark.llm.mixing import TemperedTarget, mix_to_targets
from daymark.llm.near_duplicates import find_near_duplicate_groups
from daymark.llm.quality import assess_quality, fit_quality
from daymark.llm.surrogates import replace_entities
from daymark.llm.token_files import read_token_files, write_token_files
from daymark.llm.topics import with_tokens_and_topic
from daymark.llm.toxicity import train_toxicity
from daymark.llm.vocabulary import read_tokenizer
from daymark.llm.warc import write_archives
from daymark.sinks.catalog import TableLocation
from daymark.sinks.workspace import new_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

TOXICITY_THRESHOLD = 0.3
SURROGATE_KEY_ENV_VAR = "DAYMARK_SURROGATE_KEY"

# Sample half the tokens; downweight large sources and languages, and slightly upweight rare topics.
MIX_FRACTION = 0.5
MIX_TARGETS = MappingProxyType(
    {
        "source": TemperedTarget(0.5),
        "lang": TemperedTarget(0.7),
        "topic": TemperedTarget(0.9),
    }
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using 4-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_documents(spark, data_dir), shingle_words=4)


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace the PII in every text with surrogate values.

    The key defaults to the environment variable ``DAYMARK_SURROGATE_KEY``. The fallback is a
    checksum of all original texts, so surrogates are stable for this corpus but not across corpora.
    """
    documents = read_documents(spark, data_dir)
    key = key or os.environ.get(SURROGATE_KEY_ENV_VAR) or _checksum(documents)
    pseudonymized = replace_entities(documents, key.encode())
    return pseudonymized.withColumn("n_entities", F.size("spans").cast("bigint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, score and ``kept`` flag, trusting those labelled good."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return assess_quality_with_labels(documents, read_labels(spark, data_dir)).drop(
        "text"
    )


def assess_quality_with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``assess_quality`` with the documents labelled ``quality = 1`` as the trusted set."""
    return assess_quality(
        documents, *fit_quality(documents, labels.where("quality = 1"))
    )


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell, sampling probability and ``kept`` flag in the production mix."""
    return apply_production_mix(read_documents(spark, data_dir)).select(
        "doc_id", *MIX_TARGETS, "n_tokens", "probability", "kept"
    )


def apply_production_mix(documents: DataFrame) -> DataFrame:
    """Run ``mix_to_targets`` by source, language and keyword topic."""
    return mix_to_targets(with_tokens_and_topic(documents), MIX_TARGETS, MIX_FRACTION)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, reserving the 25% ``held_out`` split for evaluation."""
    train_labels = read_labels(spark, data_dir).where(~_is_held_out())
    _, scores = train_toxicity(read_documents(spark, data_dir), train_labels)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def exact_duplicates(
    spark: SparkSession, data_dir: str, location: TableLocation | None = None
) -> DataFrame:
    """Flag exact duplicates against the digest index at ``location``, or a new index by default."""
    index = DigestIndex(spark, location or TableLocation.scratch(spark, "digest_index"))
    return index.add(read_documents(spark, data_dir))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawled_at: datetime = RUN_TIME,
) -> DataFrame:
    """Archive all pages, index the archives, and return the indexed captures."""
    output = output or new_work_folder(spark, "crawl")
    captured_at = F.timestamp_seconds(F.lit(int(crawled_at.timestamp())))
    write_archives(read_pages(spark, data_dir), f"{output}/archives", captured_at)
    write_capture_index(spark, f"{output}/archives", f"{output}/index")
    return read_capture_index(spark, f"{output}/index").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    output = output or new_work_folder(spark, "tokens")
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output, tokenizer, END_OF_DOCUMENT
    )
    return read_token_files(spark, output).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return digests of the token ids and the decoded text."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    return with_bpe_digests(
        bpe.round_trip(read_documents(spark, data_dir), tokenizer)
    ).drop("ids")


def with_bpe_digests(round_trips: DataFrame) -> DataFrame:
    """Add token counts and digests to the output of ``bpe.round_trip``, and drop the text."""
    return round_trips.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        # to_json joins the ids with commas without casting each one to a string.
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _checksum(documents: DataFrame) -> str:
    sums = (
        f"sum(cast(conv(substr(digest, {n}, 16), 16, 10) AS decimal(28)))"
        for n in (1, 17)
    )
    return str(
        tuple(
            documents.selectExpr("sha2(text, 256) AS digest").selectExpr(*sums).first()
        )
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")
