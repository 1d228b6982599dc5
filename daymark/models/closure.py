"""Predict account closure probability to estimate how much growth will be retained."""

import json
import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.functions.contacts import normalize_email, is_active, normalize_mobile
from daymark.functions.days import date_to_epoch_seconds
from daymark.operators.joins import lookup_join
from daymark.sinks.results import save
from daymark.sinks.workspace import new_work_folder
from daymark.sources import files
from daymark.sources.tables import DEVICES, USERS, read_table

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 2, 1)
FEATURES = ("channel", "has_device", "channel_and_device", "has_mobile", "email_domain")
HASHED_FEATURES = 2**12
# L2 penalty expressed in rows: a category needs many more rows than this to affect its score.
PRIOR_ROWS = 4.0


def account_features(users: DataFrame, devices: DataFrame, cutoff: date) -> DataFrame:
    """Return ``id``, ``FEATURES``, ``label`` and an ``is_training`` flag for each user row."""
    signed_in = devices.selectExpr("user_id AS uuid", "true AS signed_in").distinct()
    channel = F.expr("coalesce(concat('=', reg_platform), 'none')")
    has_device = F.expr("signed_in IS NOT NULL")
    is_training = F.expr(
        f"(status IS NOT NULL AND created_at < {date_to_epoch_seconds(cutoff)}) IS TRUE"
    )
    return lookup_join(users, signed_in, "uuid", "left").select(
        "id",
        channel.alias("channel"),
        has_device.alias("has_device"),
        F.concat(has_device.cast("string"), channel).alias("channel_and_device"),
        normalize_mobile().isNotNull().alias("has_mobile"),
        F.coalesce(F.substring_index(normalize_email(), "@", -1), F.lit("@")).alias(
            "email_domain"
        ),
        (~is_active()).cast("double").alias("label"),
        is_training.alias("is_training"),
    )


def train(examples: DataFrame, hashed_features: int = HASHED_FEATURES) -> PipelineModel:
    """Fit a regularised logistic regression on features hashed into ``hashed_features`` buckets.

    Identical examples are aggregated into one weighted row, so iterations do not scan every
    account. One low-weight example per label acts as a prior, which keeps the fit well defined when
    the input is empty or has a single class.
    """
    spark = examples.sparkSession
    prior = spark.sql("VALUES (0D, 0.5D), (1D, 0.5D) AS prior (label, weight)")
    aggregated = examples.groupBy(*FEATURES, "label").agg(
        F.expr("double(count(*)) AS weight")
    )
    with_prior = aggregated.unionByName(prior, allowMissingColumns=True).hint(
        "rebalance"
    )
    weighted_examples = save(with_prior, new_work_folder(spark, "closure_examples"))
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_ROWS / weighted_examples.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=hashed_features
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted_examples)
    if model.stages[-1].summary.totalIterations >= regression.getMaxIter():
        log.warning(
            "the regression stopped after %d iterations", regression.getMaxIter()
        )
    return model


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return ``id`` and predicted ``score``, passing ``label`` through for evaluation only."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select("id", probability.alias("score"), "label")


def area_under_roc(scores: DataFrame) -> float | None:
    """Compute the exact ROC AUC, or return None if either class is missing.

    This is the probability that a closed account scores higher than an open one, with ties counted
    as half. Concordant pairs are counted within each range partition of the scores, and pairs
    across partitions are derived from per-partition totals.
    """
    negatives_below_score = (
        F.sum("open").over(Window.partitionBy("range").orderBy("score"))
        - F.col("open") / 2
    )
    negatives_below_range = F.sum("open").over(Window.orderBy("range")) - F.col("open")
    return (
        scores.where("label IS NOT NULL")
        .groupBy("score")
        .agg(F.expr("sum(label) AS closed"), F.expr("sum(1 - label) AS open"))
        .repartitionByRange("score")
        .withColumn("range", F.spark_partition_id())
        .withColumn("wins", F.col("closed") * negatives_below_score)
        .groupBy("range")
        .agg(*(F.sum(name).alias(name) for name in ("wins", "closed", "open")))
        .withColumn("wins", F.col("wins") + F.col("closed") * negatives_below_range)
        .selectExpr("try_divide(sum(wins), sum(closed) * sum(open))")
        .first()[0]
    )


def train_and_score(
    users: DataFrame,
    devices: DataFrame,
    cutoff: date,
    folder: str,
    hashed_features: int = HASHED_FEATURES,
) -> DataFrame:
    """Train on rows created before ``cutoff`` with a non-null status, and score all others.

    Writes ``model``, ``scores`` and ``quality.json`` to ``folder``.
    """
    spark = users.sparkSession
    features = save(
        account_features(users, devices, cutoff), new_work_folder(spark, "features")
    )
    train(features.where("is_training"), hashed_features).save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    scores = save(score(model, features.where("NOT is_training")), f"{folder}/scores")
    auc = area_under_roc(scores)
    files.write_text(
        spark, f"{folder}/quality.json", json.dumps({"area_under_roc": auc})
    )
    log.info("area under the ROC curve on the scored accounts: %s", auc)
    return scores.drop("label")


def closed_account_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
    hashed_features: int = HASHED_FEATURES,
) -> DataFrame:
    """Train the account closure model and score newer registrations."""
    users = read_table(spark, data_dir, USERS)
    devices = read_table(spark, data_dir, DEVICES)
    folder = output or new_work_folder(spark, "closure_model")
    return train_and_score(users, devices, cutoff, folder, hashed_features)


def closed_account_rescore(
    spark: SparkSession, data_dir: str, trained: str
) -> DataFrame:
    """Score all accounts with the model saved by a previous run, without retraining."""
    users = read_table(spark, data_dir, USERS)
    devices = read_table(spark, data_dir, DEVICES)
    model = PipelineModel.load(f"{trained}/model")
    return score(model, account_features(users, devices, TRAINING_CUTOFF)).drop("label")
