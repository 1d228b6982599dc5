"""Tests for the models against NumPy reference results and held-out accounts."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daymark.cross_check import IS_COUNTED
from daymark.defaults import COUNTED_TYPES
from daymark.functions.days import date_to_epoch_seconds
from daymark.models.closure import (
    TRAINING_CUTOFF,
    closed_account_rescore,
    closed_account_scores,
    train_and_score,
)
from daymark.models.forecasts import forecast_registrations
from daymark.models.segments import device_mix_segments
from daymark.sources.tables import DEVICES, USERS, read_table
from tests.comparison import query
from tests.tables import make_df, collect_rows, sign_in, sorted_rows, user, write_tables

# Held-out accounts with their label and a baseline: the closure rate of similar training rows.
HELD_OUT_SQL = f"""
    WITH accounts AS (
        SELECT id, reg_platform, (status != 0)::INTEGER AS closed,
               EXISTS (FROM user_devices WHERE user_id = uuid) AS has_device,
               coalesce(status IS NOT NULL AND created_at < {date_to_epoch_seconds(TRAINING_CUTOFF)}, false)
               AS trains
        FROM app_users)
    SELECT id, closed,
           coalesce(avg(closed) FILTER (trains) OVER (PARTITION BY reg_platform, has_device),
                    avg(closed) FILTER (trains) OVER ())
    FROM accounts QUALIFY NOT trains"""


def area_under_roc(labelled_scores):
    positive_scores = [score for label, score in labelled_scores if label == 1]
    negative_scores = [score for label, score in labelled_scores if label == 0]
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def test_registration_forecast_matches_least_squares_fit(spark):
    rng = random.Random(4)
    start_date = date(2024, 1, 3)
    daily_counts = [rng.choice([0, rng.randrange(3 + day)]) for day in range(24)]
    rows = [
        user(
            100 * day + n,
            f"u{n}",
            "WEB",
            date_to_epoch_seconds(start_date + timedelta(day)),
        )
        for day, count in enumerate([*daily_counts, 50])
        for n in range(count)
    ]
    design_matrix = np.array([[day, *np.eye(7)[day % 7]] for day in range(34)])
    weights = np.linalg.lstsq(design_matrix[:24], daily_counts)[0]
    forecast_df = forecast_registrations(
        make_df(spark, USERS, rows), start_date, start_date + timedelta(23), 10
    )
    trend = pytest.approx(weights[0])
    assert sorted_rows(forecast_df) == [
        (
            "WEB",
            start_date + timedelta(day),
            pytest.approx(design_matrix[day] @ weights),
            trend,
        )
        for day in range(24, 34)
    ]


def test_closure_scores_beat_baseline_on_held_out_accounts(spark, sample_dir, tmp_path):
    scores = dict(
        collect_rows(closed_account_scores(spark, sample_dir, output=str(tmp_path)))
    )
    held_out = query(sample_dir, HELD_OUT_SQL)
    assert scores.keys() == {row[0] for row in held_out}
    model_auc = area_under_roc(
        [(label, scores[row_id]) for row_id, label, _ in held_out]
    )
    assert model_auc > area_under_roc([row[1:] for row in held_out])
    metrics = json.loads((tmp_path / "quality.json").read_text(encoding="utf-8"))
    assert metrics["area_under_roc"] == pytest.approx(model_auc, abs=1e-12)
    rescored = dict(
        collect_rows(closed_account_rescore(spark, sample_dir, str(tmp_path)))
    )
    assert scores.items() < rescored.items()


def test_held_out_labels_do_not_leak_into_scores(spark, hostile_dir, tmp_path):
    users_df = read_table(spark, hostile_dir, USERS)
    devices_df = read_table(spark, hostile_dir, DEVICES)
    is_held_out = f"created_at >= {date_to_epoch_seconds(TRAINING_CUTOFF)}"
    flipped_df = users_df.withColumn(
        "status", F.expr(f"if({is_held_out}, int(status = 0), status)")
    )
    original_scores, flipped_scores = (
        dict(
            collect_rows(
                train_and_score(df, devices_df, TRAINING_CUTOFF, str(tmp_path / name))
            )
        )
        for name, df in (("plain", users_df), ("altered", flipped_df))
    )
    assert flipped_scores == pytest.approx(original_scores)


@pytest.mark.parametrize(
    "training_rows", [[], [user(1, created_at=5)]], ids=["none", "one label"]
)
def test_scores_accounts_with_empty_or_single_class_training_set(
    spark, tmp_path, training_rows
):
    data_dir = write_tables(
        tmp_path, app_users=[*training_rows, user(2, None, None, None, None)]
    )
    ((row_id, score),) = collect_rows(closed_account_scores(spark, data_dir))
    assert row_id == 2
    assert 0 < score < 1


def test_segments_converge_to_kmeans_optimum(spark, sample_dir, tmp_path):
    shares_sql = ", ".join(
        f"avg((device_type = {device_type})::INTEGER)" for device_type in COUNTED_TYPES
    )
    reference_rows = query(
        sample_dir,
        f"""SELECT user_id, [{shares_sql}] FROM user_devices
            WHERE {IS_COUNTED} AND user_id IS NOT NULL GROUP BY ALL ORDER BY user_id""",
    )
    result_df = device_mix_segments(
        spark, sample_dir, output=str(tmp_path / "segments")
    )
    user_ids, segments, distances = map(
        np.array, zip(*sorted_rows(result_df), strict=True)
    )
    assert list(user_ids) == [user_id for user_id, _ in reference_rows]

    features = np.array([mix for _, mix in reference_rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(features)), segments]
    )
    assert np.mean(distances <= squared_distances.min(axis=1) + 1e-9) >= 0.98
    assert len(np.unique(np.c_[features, segments], axis=0)) == len(
        np.unique(features, axis=0)
    )

    saved_segments = (
        pq.read_table(tmp_path / "segments").sort_by("segment").to_pandas().to_numpy()
    )
    assert saved_segments == pytest.approx(
        np.c_[range(5), np.bincount(segments), centroids]
    )


@pytest.mark.parametrize("mix_count", [0, 1, 5, 6])
def test_segment_count_matches_distinct_mix_count_up_to_k(spark, tmp_path, mix_count):
    rows = [
        sign_in(f"user {mix_index} {user_index}", device_type)
        for mix_index in range(mix_count)
        for user_index in range(50 if mix_index == 0 else 1)
        for device_type in [2] + [1] * 4**mix_index
    ]
    result_df = device_mix_segments(spark, write_tables(tmp_path, user_devices=rows))
    assert {row.segment for row in result_df.collect()} == set(range(min(mix_count, 5)))
