"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Mine lexicons for the corpus's languages from the labelled documents, if any, and add them to the
   built-in lexicon and pattern voters. Remove lexicon terms that the labels show to be harmless.
2. Apply all voters to all documents. A generative label model estimates voter accuracies and
   correlations from the vote pattern counts.
3. Train a logistic regression on all documents, using the posteriors as soft labels. The features
   are the votes and all terms associated with high posteriors, whether or not they are in a lexicon.

Every step deduplicates texts, since duplicates add no evidence.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.corpus import array_literal, deduplicate_texts
from daymark.llm.label_model import LabelModel, fit_label_model
from daymark.llm.ragged import Ragged
from daymark.llm.tasks import Columns, map_batches
from daymark.llm.voters import DEFAULT_VOTERS, STEM_LENGTHS, Terms, Voters
from daymark.sinks.results import stage

# Bounds the label model's input, which has one row per observed vote pattern.
MAX_VOTERS = 20
MINED_LEXICONS = 6

# A term is predictive if both the count and the fraction of its texts that are toxic are high enough.
_MIN_SUPPORT = 2.5
_MIN_PRECISION = 0.75
_IS_PREDICTIVE = f"toxic >= {_MIN_SUPPORT} AND toxic >= {_MIN_PRECISION} * texts"
_IS_HARMLESS = f"texts - toxic >= {_MIN_SUPPORT} AND texts - toxic > toxic"

# The shorter stems implied by a term. A ``**`` suffix is preserved.
_BROADER_TERMS = f"""
    transform(
      filter(array{tuple(STEM_LENGTHS)}, n -> n < length(replace(term, '*'))),
      n -> concat(left(term, n), if(endswith(term, '**'), '**', '*')))"""

_PRIOR_VARIANCE = 25.0
_MAX_BATCH_BYTES = 4 << 20

Labeller = Callable[[pa.RecordBatch, Terms], np.ndarray]


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model with one weight for each voter, followed by one for each term."""

    voters: Voters
    label_model: LabelModel
    terms: list[str]
    weights: list[float]
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for new documents, without a shuffle."""
        return self._scored(
            _extract_features(documents, self.voters, self.label_model, self.terms)
        )

    def _scored(self, features: DataFrame) -> DataFrame:
        weights = array_literal(features.sparkSession, self.weights)
        margin = F.aggregate(
            "features", F.lit(self.intercept), lambda acc, idx: acc + weights[idx]
        )
        return features.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    voters: Voters = DEFAULT_VOTERS,
    max_labelled: int = 500_000,
) -> tuple[ToxicityClassifier, DataFrame]:
    """Train a classifier on a corpus and return it with ``doc_id`` and ``score`` for every row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1), and may be empty. It is downsampled by hash to
    at most ``max_labelled`` documents. The model has one weight per predictive term, with no cap on
    vocabulary size. Scores range from 0 to 1 and depend only on the text.

    Null texts are treated as empty and get the score of a text with no toxicity signal. Texts are
    never truncated. Label rows containing nulls are ignored, and conflicting labels for a text
    resolve to toxic. Texts are deduplicated for training, but all rows are scored, including those
    with null or duplicate ids. Other columns are ignored.
    """
    if len(voters.names) + MINED_LEXICONS > MAX_VOTERS:
        raise ValueError(f"at most {MAX_VOTERS - MINED_LEXICONS} voters can be given")
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("known"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    texts = documents.select("doc_id", "text")
    labelled_texts = texts.join(
        F.broadcast(stage(sampled_labels, "labels")), "doc_id", "left"
    )
    unique_texts = deduplicate_texts(labelled_texts, "known")

    voters = _adapt_voters(voters, unique_texts.where("known IS NOT NULL"))
    label_model = _fit_to_votes(unique_texts, voters)

    def compute_posterior(_: pa.RecordBatch, batch_terms: Terms) -> np.ndarray:
        return label_model.posterior(voters.vote(batch_terms))

    predictive_terms = _find_predictive_terms(
        _term_counts(unique_texts.select("text"), compute_posterior)
    )
    terms = sorted(row.term for row in predictive_terms.select("term").collect())
    features = stage(_extract_features(texts, voters, label_model, terms), "features")
    weights, intercept = _fit_weights(features, len(voters.names) + len(terms))
    classifier = ToxicityClassifier(voters, label_model, terms, weights, intercept)
    return classifier, classifier._scored(features)


def _adapt_voters(voters: Voters, labelled_texts: DataFrame) -> Voters:
    """Remove lexicon terms that the labels show to be harmless, and append mined lexicons.

    An insult in one language can be an everyday word in another. Keeping it would lower the label
    model's accuracy estimate for the whole lexicon.
    """
    is_false_positive = F.col("term").isin(voters.terms) & F.expr(_IS_HARMLESS)
    counts = _term_counts(labelled_texts, lambda batch, _: batch["known"].to_numpy())
    counts = stage(counts.where(is_false_positive | F.expr(_IS_PREDICTIVE)), "terms")
    voters = voters.without(
        {row.term for row in counts.where(is_false_positive).collect()}
    )
    mined_terms = _select_top_terms(_find_predictive_terms(counts), labelled_texts)
    lexicons = {
        f"mined_{i}": " ".join(mined_terms[i::MINED_LEXICONS])
        for i in range(MINED_LEXICONS)
    }
    return Voters({**voters.lexicons, **lexicons}, voters.patterns)


def _term_counts(texts: DataFrame, labeller: Labeller) -> DataFrame:
    """Count the ``texts`` that contain each ``term``, and how many of them are ``toxic``."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        terms = Terms(batch["text"])
        vocabulary, term_ids = terms.every()
        weights = np.repeat(labeller(batch, terms), term_ids.sizes)
        vocab_size = len(vocabulary)
        toxic_counts = np.bincount(term_ids.values, weights, minlength=vocab_size)
        return (
            vocabulary,
            toxic_counts,
            np.bincount(term_ids.values, minlength=vocab_size),
        )

    return (
        map_batches(
            texts,
            count_terms,
            "term string, toxic double, texts bigint",
            _MAX_BATCH_BYTES,
        )
        .groupBy("term")
        .agg(F.round(F.sum("toxic"), 3).alias("toxic"), F.sum("texts").alias("texts"))
    )


def _find_predictive_terms(counts: DataFrame) -> DataFrame:
    """Return each ``term`` found mostly in toxic texts, with its smoothed odds as ``evidence``."""
    predictive_terms = stage(counts.where(_IS_PREDICTIVE), "telling")
    pruned_terms = predictive_terms.join(
        _find_redundant_stems(predictive_terms), "term", "anti"
    )
    return pruned_terms.selectExpr("term", "toxic / (texts - toxic + 1) AS evidence")


def _find_redundant_stems(counts: DataFrame) -> DataFrame:
    """Return stems whose evidence comes from one narrower term, e.g. ``tra*`` from ``trash``.

    They add no signal in this corpus and would cause false positives like ``travel`` in others.
    """
    narrower_counts = counts.selectExpr(
        f"explode({_BROADER_TERMS}) AS term",
        "toxic AS narrower_toxic",
        "texts AS narrower_texts",
    )
    is_redundant = (
        f"toxic - narrower_toxic <= {_MIN_PRECISION} * (texts - narrower_texts)"
    )
    return counts.join(narrower_counts, "term").where(is_redundant).select("term")


def _select_top_terms(
    predictive_terms: DataFrame, labelled_texts: DataFrame
) -> list[str]:
    """Return the terms that rank highest in at least two toxic texts, by descending evidence.

    Words that co-occur in a few toxic texts by chance also look predictive, but do not outrank the
    terms that actually make those texts toxic.
    """

    def build_inverted_index(batch: pa.RecordBatch) -> Columns:
        vocabulary, term_ids = Terms(batch["text"]).every()
        hashes = batch["text_hash"].to_numpy()[
            term_ids.owners()[term_ids.values.argsort()]
        ]
        doc_freqs = np.bincount(term_ids.values, minlength=len(vocabulary))
        return vocabulary, Ragged(hashes, doc_freqs).to_arrow()

    toxic_texts = labelled_texts.where("known = 1").select(
        F.xxhash64("text").alias("text_hash"), "text"
    )
    top_terms = (
        map_batches(
            toxic_texts,
            build_inverted_index,
            "term string, hashes array<bigint>",
            _MAX_BATCH_BYTES,
        )
        .join(predictive_terms, "term")
        .select("evidence", "term", F.explode("hashes").alias("text_hash"))
        .groupBy("text_hash")
        .agg(F.max(F.struct("evidence", "term")).alias("best"))
        .groupBy("best")
        .count()
        .where("count > 1")
        .select("best.*")
    )
    return [row.term for row in sorted(top_terms.collect(), reverse=True)]


def _fit_to_votes(texts: DataFrame, voters: Voters) -> LabelModel:
    bitmasks = 1 << np.arange(len(voters.names))

    def encode_votes(batch: pa.RecordBatch) -> Columns:
        return voters.vote(Terms(batch["text"])) @ bitmasks, batch["known"]

    vote_patterns = map_batches(
        texts, encode_votes, "votes bigint, known double", _MAX_BATCH_BYTES
    )
    pattern_counts = vote_patterns.groupBy("votes", "known").count().collect()
    votes, labels, counts = (
        np.array(sorted(pattern_counts, key=str), float).reshape(-1, 3).T
    )
    return fit_label_model(votes.astype(int)[:, None] & bitmasks > 0, counts, labels)


def _extract_features(
    documents: DataFrame, voters: Voters, label_model: LabelModel, vocabulary: list[str]
) -> DataFrame:
    """Return the active feature indices and the label model's posterior for each document."""

    def featurize(batch: pa.RecordBatch) -> Columns:
        terms = Terms(batch["text"])
        votes = voters.vote(terms)
        term_features = terms.among(vocabulary)
        vote_features = Ragged(votes.nonzero()[1], votes.sum(axis=1))
        term_features = Ragged(
            term_features.values + votes.shape[1], term_features.sizes
        )
        keys = batch["doc_id"], batch["text_hash"]
        return (
            *keys,
            vote_features.to_arrow(),
            term_features.to_arrow(),
            label_model.posterior(votes),
        )

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id bigint, text_hash bigint, votes array<int>, terms array<int>, posterior double"
    return map_batches(texts, featurize, schema, _MAX_BATCH_BYTES).selectExpr(
        "doc_id", "text_hash", "concat(votes, terms) AS features", "posterior"
    )


def _fit_weights(features: DataFrame, n_features: int) -> tuple[list[float], float]:
    """Fit a logistic regression on soft labels, with one weighted row per feature set and class."""
    # Add an empty example with a near-zero posterior so that both classes are always present.
    dummy_example = features.sparkSession.sql(
        "SELECT cast(array() AS array<int>), 0.01D"
    )
    examples = stage(
        features.select(
            "text_hash", F.sort_array("features").alias("features"), "posterior"
        )
        .groupBy("text_hash", "features")
        .agg(F.max("posterior").alias("posterior"))
        .drop("text_hash")
        .union(dummy_example)
        .groupBy(F.col("features").cast("array<string>").alias("numbers"))
        .agg(
            F.sum("posterior").alias("toxic"),
            F.sum(1 - F.col("posterior")).alias("clean"),
        )
        .selectExpr("numbers", "stack(2, 1D, toxic, 0D, clean) AS (label, weight)"),
        "examples",
    )
    feature_ids = [str(idx) for idx in range(n_features)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_ids, "numbers", "features"
    )
    reg_param = 1 / (_PRIOR_VARIANCE * examples.agg(F.sum("weight")).first()[0])
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    )
    model = estimator.fit(vectorizer.transform(examples))
    return model.coefficients.toArray().tolist(), model.intercept
