"""Segment accounts by the distribution of their sign-ins across platforms."""

import logging
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.defaults import COUNTED_TYPES
from daymark.functions.platforms import is_counted
from daymark.sinks.results import save
from daymark.sinks.workspace import new_work_folder
from daymark.sources.tables import DEVICES, read_table

log = logging.getLogger(__name__)

SEGMENTS = 5
MAX_ITERATIONS = 100
# k-means converges to a local optimum, so several seeds are run in parallel.
RESTARTS = 6


def compute_device_shares(
    devices: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Compute each user's share of counted sign-ins per device type, as ``share_<type>``."""
    share_exprs = (
        F.expr(f"count_if(device_type = {code:d}) / count(*)").alias(f"share_{code}")
        for code in sorted(set(device_types))
    )
    sign_ins = devices.where(is_counted(device_types)).where("user_id IS NOT NULL")
    return sign_ins.groupBy("user_id").agg(*share_exprs)


def with_segments(
    device_shares: DataFrame,
    share_cols: Sequence[str],
    segments: int,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each user's zero-based ``segment``. Users with identical shares get the same segment.

    Most users have one of a few share vectors, so k-means runs on the distinct vectors, weighted by
    user count. If there are at most ``segments`` distinct vectors, each gets its own segment.
    """
    distinct_shares = save(
        device_shares.groupBy(*share_cols).count(),
        new_work_folder(device_shares.sparkSession, "mixes"),
    )
    if distinct_shares.count() <= segments:
        segment_id = F.row_number().over(Window.orderBy(*share_cols)) - 1
        return device_shares.join(
            F.broadcast(
                distinct_shares.select(*share_cols, segment_id.alias("segment"))
            ),
            share_cols,
        )
    assembler = VectorAssembler(inputCols=list(share_cols), outputCol="features")
    model = _fit_best_model(
        assembler.transform(distinct_shares), segments, max_iterations
    )
    return model.transform(assembler.transform(device_shares)).drop("features")


def segment_audience(
    devices: DataFrame, segments: int, folder: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each user's ``segment`` and squared ``distance`` from the segment centroid.

    Segment sizes and centroids are written to a new folder.
    """
    device_shares = save(
        compute_device_shares(devices),
        new_work_folder(devices.sparkSession, "user_mixes"),
    )
    share_cols = [name for name in device_shares.columns if name != "user_id"]
    assignments = with_segments(device_shares, share_cols, segments, max_iterations)
    mean_exprs = (F.avg(name).alias(f"mean_{name}") for name in share_cols)
    summary = save(
        assignments.groupBy("segment").agg(F.count("*").alias("size"), *mean_exprs),
        folder,
    )
    distance_sql = " + ".join(
        f"pow(`{name}` - `mean_{name}`, 2)" for name in share_cols
    )
    return assignments.join(F.broadcast(summary), "segment").selectExpr(
        "user_id", "segment", f"{distance_sql} AS distance"
    )


def device_mix_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = SEGMENTS,
    output: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster accounts into audience segments by their share of sign-ins on each platform."""
    devices = read_table(spark, data_dir, DEVICES, ["user_id", "device_type"])
    folder = output or new_work_folder(spark, "segments")
    return segment_audience(devices, segments, folder, max_iterations)


def _fit_best_model(
    points: DataFrame, segments: int, max_iterations: int
) -> KMeansModel:
    """Fit one model per seed and pick the best by fewest empty clusters, then lowest cost.

    An initialization step may add only one centroid when the points are few or close together, so
    one step is run per segment. The row solver also handles an initialization with fewer than k.
    """
    k_means = KMeans(
        k=segments,
        initSteps=segments,
        maxIter=max_iterations,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = k_means.fit(points, {k_means.seed: seed})
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (-n_nonempty, model.summary.trainingCost), model

    with ThreadPoolExecutor(RESTARTS) as pool:
        best_model = min(pool.map(fit, range(RESTARTS)), key=lambda result: result[0])[
            1
        ]
    if best_model.summary.numIter >= max_iterations:
        log.warning(
            "k-means stopped after %d iterations and may not have settled",
            max_iterations,
        )
    return best_model
