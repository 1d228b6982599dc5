"""Tests for the label model on simulated votes and the toxicity classifier on held-out texts.

The abusive texts are synthetic test data.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from daymark.llm.corpus import read_labels
from daymark.llm.label_model import fit_label_model
from daymark.llm.queries import toxicity_scores
from daymark.llm.toxicity import train_toxicity
from daymark.llm.voters import DEFAULT_VOTERS, Terms
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    make_df_with_conflicting_columns,
    random_text,
)
from tests.tables import make_df, collect_rows, sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.5, 0.7, 0.4], [0.02, 0.01, 0.03, 0.05, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.05
    )
    assert model.correlations[4, 5] == pytest.approx(1)
    assert abs(model.correlations[0, 1]) < 0.1
    duplicate_pair_posterior, accurate_pair_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]], bool)
    )
    assert duplicate_pair_posterior < 0.1 < 0.9 < accurate_pair_posterior


def test_terms_include_words_stems_and_shared_stems():
    terms = Terms(pa.array(["Abcd, abce! abcd", None, "ÉTÉ—abcd"]))
    vocabulary, term_ids = terms.every()
    assert [sorted(vocabulary.take(row).to_pylist()) for row in term_ids] == [
        ["abc*", "abc**", "abcd", "abce"],
        [],
        ["abc*", "abcd", "été"],
    ]
    assert terms.among(["abc**", "none", "été"]).to_arrow().to_pylist() == [
        [0],
        [],
        [2],
    ]


@pytest.mark.parametrize(
    ("text", "fired"),
    [
        ("What IDIOTS!", ["insults"]),
        ("you're a pig, go to hell", ["name_calling", "dismissal"]),
        ("Scunthorpe takes out the trash; a closer look", []),
        (None, []),
    ],
)
def test_default_voters(text, fired):
    (votes,) = DEFAULT_VOTERS.vote(Terms(pa.array([text], pa.string())))
    assert [name for name, vote in zip(DEFAULT_VOTERS.names, votes) if vote] == fired


def test_learns_unknown_language_from_labels_with_edge_case_rows(spark):
    def make_text(n):
        return random_text(n, 80) + (f" grmbl{n}x grmbl{n}y" if n % 5 == 0 else "")

    labels = [
        *((n, int(n % 5 == 0)) for n in range(150)),
        (None, 1),
        (1, None),
        (5, 0),
        (5, 1),
    ]
    documents_df = make_df_with_conflicting_columns(
        spark, [*((n, make_text(n)) for n in range(400)), *EDGE_CASE_ROWS]
    )
    classifier, scores_df = train_toxicity(
        documents_df, make_df(spark, LABELS_SCHEMA, labels)
    )
    scores = collect_rows(scores_df)
    assert len(scores) == 400 + len(EDGE_CASE_ROWS)
    assert all(0 < score < 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.3} == set(range(0, 400, 5))

    unseen_rows = [
        (1, make_text(1001)),
        (2, make_text(1005)),
        (3, f"{random_text(7, 50_000)} {make_text(1010)}"),
    ]
    unseen_scores = sorted_rows(
        classifier.score(make_df(spark, TEXTS_SCHEMA, unseen_rows))
    )
    assert [score >= 0.3 for _, score in unseen_scores] == [False, True, True]


def test_duplicates_of_long_toxic_text_do_not_change_scores(spark):
    def score_with_duplicates(n_copies):
        duplicates = [(n, long_text) for n in range(400, 400 + n_copies)]
        labels = [
            *((n, int(n % 5 == 0)) for n in range(150)),
            *((n, 1) for n, _ in duplicates),
        ]
        _, scores_df = train_toxicity(
            make_df(spark, TEXTS_SCHEMA, rows + duplicates),
            make_df(spark, LABELS_SCHEMA, labels),
        )
        return [score for _, score in sorted_rows(scores_df)]

    rows = [
        (n, random_text(n, 80) + f" grmbl{n}x grmbl{n}y" * (n % 5 == 0))
        for n in range(400)
    ]
    long_text = " ".join(f"{n}q" for n in range(1000, 3500)) + " you idiot"
    scores = score_with_duplicates(200)
    assert [score >= 0.3 for score in scores] == [
        n % 5 == 0 or n >= 400 for n in range(600)
    ]
    assert scores[:401] == pytest.approx(score_with_duplicates(1), abs=1e-3)


def test_large_toxic_vocabulary_is_not_truncated_in_lexicons_or_classifier(spark):
    insults = ["".join(letters) for letters in product("bcdfghjklmnpq", repeat=3)]
    suffixes = insults * 3 + [""] * 9000
    rows = [(n, f"harmless{n} {suffix}") for n, suffix in enumerate(suffixes)]
    labels = [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)]
    classifier, _ = train_toxicity(
        make_df(spark, TEXTS_SCHEMA, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert set(insults) <= set(classifier.voters.terms)
    assert classifier.terms == insults


def test_word_sharing_prefix_with_insult_is_not_flagged(spark):
    insults = ["trash", "disgusting", *[""] * 6]
    rows = [(n, f"{random_text(n, 40)} {insults[n % 8]}") for n in range(240)]
    labels = [(n, int(n % 8 < 2)) for n in range(120)]
    classifier, _ = train_toxicity(
        make_df(spark, TEXTS_SCHEMA, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    unseen_texts = [
        "trains travel a long distance",
        "a discreet disguise",
        "trash",
        "disgusting",
    ]
    scores = sorted_rows(
        classifier.score(make_df(spark, TEXTS_SCHEMA, list(enumerate(unseen_texts))))
    )
    assert [score >= 0.3 for _, score in scores] == [False, False, True, True]


def test_benign_term_is_pruned_without_discarding_its_lexicon(spark):
    suffixes = [
        "stupid",
        "pathetic",
        "worthless",
        "despicable",
        *["vile"] * 16,
        *[""] * 20,
    ]
    rows = [(n, f"{random_text(n, 40)} {suffixes[n % 40]}") for n in range(400)]
    labels = [(n, int(n % 40 < 4)) for n in range(80)]
    classifier, scores_df = train_toxicity(
        make_df(spark, TEXTS_SCHEMA, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert [score >= 0.3 for _, score in sorted_rows(scores_df)] == [
        n % 40 < 4 for n in range(400)
    ]
    assert "vile" not in classifier.voters.lexicons["contempt"].split()


def test_falls_back_to_default_voters_without_labels(spark):
    insults = [
        "you stupid idiot",
        "shit, what a moron",
        "pathetic scum, go to hell",
        *[""] * 9,
    ]
    rows = [(n, f"{random_text(n, 40)} {insults[n % 12]}") for n in range(240)]
    _, scores_df = train_toxicity(
        make_df(spark, TEXTS_SCHEMA, rows), make_df(spark, LABELS_SCHEMA, [])
    )
    assert [score >= 0.3 for _, score in sorted_rows(scores_df)] == [
        n % 12 < 3 for n in range(240)
    ]


def test_empty_input_returns_no_scores(spark):
    assert train_toxicity(
        make_df(spark, TEXTS_SCHEMA, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
    )[1].isEmpty()


def test_toxicity_scores_precision_and_recall_on_held_out_split(spark, large_dir):
    held_out_df = toxicity_scores(spark, large_dir).where("held_out")
    labelled_df = held_out_df.join(read_labels(spark, large_dir), "doc_id")
    toxic, predicted = np.array(
        collect_rows(labelled_df.select("toxic", "predicted")), bool
    ).T
    assert predicted[toxic].mean() > 0.9
    assert toxic[predicted].mean() > 0.9
