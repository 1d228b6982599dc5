"""Derive token counts and coarse topic labels for corpora that lack them."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.corpus import pack, unpack, tokenize_words

GENERAL = "general"

# Space-separated English keywords for each topic.
TOPIC_KEYWORDS = MappingProxyType(
    {
        "business": "company customers investors market price profit revenue sales",
        "computing": "algorithm code computer database password server software token",
        "health": "disease doctor health hospital medicine patients symptoms treatment",
        "law": "contract copyright court law legal license licensed rights",
        "science": "biology chemistry experiment physics research scientists species theory",
        "sport": "championship coach football league match players season team",
    }
)


def with_tokens_and_topic(
    documents: DataFrame, keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``n_tokens`` (the word count) and the ``topic`` with the most distinct keyword matches.

    Keywords match whole words, as given or in title case. Ties go to the topic that sorts first.
    Null texts and texts without a match are labelled ``general``. Existing ``n_tokens`` and
    ``topic`` columns are overwritten.
    """

    def build_case_variants(terms: str) -> Column:
        return F.split(F.lit(f"{terms} {terms.title()}"), " ")

    topic_scores = [
        F.struct(
            -F.size(F.array_intersect("found", build_case_variants(terms))),
            F.lit(topic).alias("name"),
        )
        for topic, terms in keywords.items()
    ]
    best_topic = F.when(
        F.size("found") > 0, F.array_min(F.array(*topic_scores))["name"]
    ).otherwise(GENERAL)
    annotated = (
        pack(documents, words=tokenize_words(F.col("text")))
        .withColumn(
            "found",
            F.array_intersect(
                "words", build_case_variants(" ".join(keywords.values()))
            ),
        )
        .withColumns({"n_tokens": F.size("words").cast("bigint"), "topic": best_topic})
    )
    return unpack(annotated, "n_tokens", "topic")
