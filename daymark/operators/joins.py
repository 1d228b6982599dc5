"""Join operators that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.tally import ObservedMetrics
from daymark.session import get_shuffle_partitions
from daymark.sinks.results import stage

PAIRS_PER_TASK = 10_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per ``key``.

    Returns the same rows as ``df.join(lookup_df, key, how)`` for an inner, left, semi or anti join,
    but with a different plan. The lookup table is usually aggregated by the join key, so a plain
    join reuses its partitioning, which prevents adaptive query execution (AQE) from splitting
    skewed partitions. The null-safe condition forces a new shuffle on both sides, which AQE can
    split. Null keys still never match, and a small lookup table is still broadcast.
    """
    if how in ("inner", "semi"):
        df = df.where(f"{key} IS NOT NULL")
    lookup_df = lookup_df.where(f"{key} IS NOT NULL").withColumnRenamed(
        key, "_lookup_key"
    )
    return df.join(lookup_df, F.expr(f"{key} <=> _lookup_key"), how).drop("_lookup_key")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    block_rows: int = 500,
    keys: Sequence[str] = ("key",),
) -> DataFrame:
    """Run a salted many-to-many inner join on ``keys``.

    AQE detects skew from input size, so it misses joins whose output explodes. The rows of each
    hot key are split into blocks by ``salt``, a stored column that distinguishes rows, and each
    pair of blocks (a tile) is joined separately. The partition count scales with the number of
    output pairs.

    Only key hashes are counted, and only hot keys are looked up, so the rows are shuffled once as
    long as the hot keys can be broadcast. A hash collision affects the tiling but not the result.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    left = left.where(keys_not_null)
    right = right.where(keys_not_null)
    all_keys = left.selectExpr(*keys, "1 AS m", "0 AS n").union(
        right.selectExpr(*keys, "0", "1")
    )
    key_hash = F.hash(
        *(F.col(key).cast(all_keys.schema[key].dataType) for key in keys)
    ).alias("_hash")
    key_counts = all_keys.groupBy(key_hash).agg(
        F.sum("m").alias("m"), F.sum("n").alias("n")
    )
    hot_keys = key_counts.where(f"greatest(m, n, m * n) > {block_rows}")
    metrics = ObservedMetrics()
    staged_hot_keys = stage(
        metrics.watch(hot_keys, F.expr("coalesce(sum(m * n), 0) AS pairs")), "grids"
    )
    num_partitions = max(
        metrics.result()["pairs"] // PAIRS_PER_TASK,
        get_shuffle_partitions(left.sparkSession),
    )
    join_keys = [*keys, "m_block", "n_block"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        block_expr = f"pmod(xxhash64(salt), ceil({this_side} / {block_rows})) AS {this_side}_block"
        replicate_expr = f"explode(sequence(0, ceil({other_side} / {block_rows}) - 1)) AS {other_side}_block"
        with_counts = lookup_join(
            df.select("*", key_hash), staged_hot_keys, "_hash", "left"
        ).fillna(1, ["m", "n"])
        salted_df = with_counts.where(f"{other_side} > 0").selectExpr(
            "*", block_expr, replicate_expr
        )
        return salted_df.drop("salt", "_hash", "m", "n").repartition(
            num_partitions, *join_keys
        )

    return (
        assign_tiles(left, "m", "n")
        .join(assign_tiles(right, "n", "m"), join_keys)
        .drop("m_block", "n_block")
    )


def drop_singleton_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is known to be unique, as a prefilter for costlier work on duplicates.

    Only 64-bit key hashes are counted. A hash collision may keep a unique key but never drops a
    duplicate one, so downstream results are exact.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(key))
    duplicate_hashes = hashed_df.groupBy("_hash").count().where("count > 1")
    return lookup_join(hashed_df, duplicate_hashes, "_hash", "semi").drop("_hash")
