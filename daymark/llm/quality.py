"""Quality filtering by a text's likelihood ratio under trusted documents versus the full corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, as in importance resampling for
data selection (Xie, Santurkar, Ma and Liang, 2023). Only built-in Spark expressions are used.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm.corpus import (
    MAX_BROADCAST_IDS,
    array_literal,
    deduplicate_texts,
    is_blank,
    pack,
    unpack,
    tokenize_words,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

# The threshold is a low quantile of the trusted scores minus a margin. The quantile is robust to a
# few wrong labels. The margin allows for good texts below that quantile, and for the in-sample bias
# of up to about 0.05 that a trusted text gets from its own n-grams.
_LOW_QUANTILE = 0.05
_MARGIN = 0.08

# Trigrams are identified by a 64-bit hash, so sorting makes duplicates adjacent. As a prefilter,
# sort integers that pack half the hash with the start index: this is fast and leaves few candidates.
_COARSE_SORTED_WINDOWS = """
    sort_array(transform(
      slice(pairs, 1, greatest(size(pairs) - 2, 0)),
      (pair, i) -> shiftleft(xxhash64(pair, hashes[i + 2]), 32) | i))"""
_SORTED_WINDOWS = """
    sort_array(transform(
      transform(
        filter(rough, (w, i) -> (w ^ get(rough, i - 1)) >> 32 = 0
                             OR (w ^ get(rough, i + 1)) >> 32 = 0),
        w -> int(w & 4294967295)),
      i -> struct(xxhash64(pairs[i], hashes[i + 2]) AS hash, i AS start)))"""
_REPEAT_WORDS = """
    size(array_distinct(flatten(transform(
      filter(windows, (w, i) -> w.hash IN (get(windows, i - 1).hash, get(windows, i + 1).hash)),
      w -> array(w.start, w.start + 1, w.start + 2)))))"""


class QualityModel(NamedTuple):
    """Fitted model parameters, in the argument order of ``assess_quality``."""

    log_ratios: list[float]
    min_log_ratio: float


def fit_quality(
    documents: DataFrame,
    trusted: DataFrame,
    buckets: int = 65_536,
    smoothing: float = 20.0,
) -> QualityModel:
    """Fit a log ratio per hash bucket, and a threshold from the scores of all trusted texts.

    ``trusted`` lists the ``doc_id`` of known good documents. Texts are deduplicated, and a text is
    trusted if any of its duplicates is. Each bucket gets ``smoothing`` pseudocounts on the trusted
    side and a proportional number on the corpus side, so sparse buckets have a log ratio near 0.
    Without any trusted text, all log ratios are 0 and every score passes.
    """
    trusted_ids = (
        trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
    )
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        trusted_ids = F.broadcast(trusted_ids)
    texts = documents.select("doc_id", "text").join(trusted_ids, "doc_id", "left")
    texts = deduplicate_texts(texts, "is_trusted")
    hashed = _with_hashes(texts.withColumn("words", tokenize_words(F.col("text"))))
    log_ratios = _fit_log_ratios(hashed, buckets, smoothing)
    return QualityModel(log_ratios, _fit_threshold(hashed, log_ratios))


def _fit_log_ratios(hashed: DataFrame, buckets: int, smoothing: float) -> list[float]:
    """Compute each hash bucket's log ratio of trusted to overall relative n-gram frequency."""
    counts = (
        hashed.select(
            "is_trusted", F.explode(F.concat("hashes", "pairs")).alias("ngram")
        )
        .groupBy(F.pmod("ngram", F.lit(buckets)))
        .agg(F.count("is_trusted"), F.count("*"))
        .collect()
    )
    trusted_share = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    log_ratios = [0.0] * buckets
    for bucket, trusted_count, total_count in counts:
        ratio = (trusted_count + smoothing) / (total_count * trusted_share + smoothing)
        log_ratios[bucket] = round(math.log(ratio), 4)
    return log_ratios


def _fit_threshold(hashed: DataFrame, log_ratios: Sequence[float]) -> float:
    trusted = hashed.where(F.col("is_trusted") & ~is_blank(F.col("text")))
    # Rounding keeps the cardinality low, so the exact percentile needs little memory.
    score = F.round(_mean_log_ratio(hashed.sparkSession, log_ratios), 4).alias("score")
    (quantile,) = (
        trusted.select(score).agg(F.percentile("score", _LOW_QUANTILE)).first()
    )
    return -math.inf if quantile is None else quantile - _MARGIN


def assess_quality(
    documents: DataFrame, log_ratios: Sequence[float], min_log_ratio: float
) -> DataFrame:
    """Add quality metrics, a score and a ``kept`` flag to every row, without a shuffle.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters that match ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by trigrams that repeat within the text.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` repeated ones.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams, to normalize for length.
    - ``kept``: not ``base_failed``, and a ``log_ratio`` of at least ``min_log_ratio``.

    A null text is treated as empty, scores 0 and fails. Long texts are not truncated. Results
    depend only on a row's text, so ids may be null or duplicated. Other columns pass through,
    unless an output column has the same name.
    """
    text = F.col("text")
    tokenized = pack(documents, text=F.coalesce(text, F.lit(""))).withColumns(
        {
            "words": tokenize_words(text),
            "lines": F.filter(F.split(text, "\n"), lambda x: ~is_blank(x)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_REPEAT_WORDS),
    }
    failure_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scored = (
        _with_hashes(tokenized)
        .withColumn("rough", F.expr(_COARSE_SORTED_WINDOWS))
        .withColumn("windows", F.expr(_SORTED_WINDOWS))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("log_ratio", _mean_log_ratio(documents.sparkSession, log_ratios))
        .withColumn("base_failed", F.expr(failure_sql))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )
    return unpack(scored, *counts, "base_failed", "kept", "log_ratio")


def _mean_log_ratio(spark: SparkSession, log_ratios: Sequence[float]) -> Column:
    """Return the mean log ratio over a row's ``hashes`` and ``pairs``, or 0 if they are empty."""
    ratios = array_literal(spark, log_ratios)

    def add_ratio(acc: Column, ngram: Column) -> Column:
        return acc + ratios[F.pmod(ngram, F.lit(len(log_ratios)))]

    total = F.aggregate(F.concat("hashes", "pairs"), F.lit(0.0), add_ratio)
    return total / F.greatest(2 * F.size("hashes").cast("bigint"), F.lit(1))


def _with_hashes(df: DataFrame) -> DataFrame:
    """Add unigram and bigram hashes of ``words``, pairing the last word with the end of the text.

    Case and punctuation are preserved, because all caps and excess punctuation signal low quality.
    """
    bigram_sql = "transform(hashes, (hash, i) -> xxhash64(hash, get(hashes, i + 1)))"
    unigram_hashes = F.transform("words", lambda word: F.xxhash64(word))
    return df.withColumn("hashes", unigram_hashes).withColumn(
        "pairs", F.expr(bigram_sql)
    )
