"""Clustering of similar texts from LSH buckets, without an all-pairs comparison per bucket.

The resulting groups are identical to those from comparing all pairs within every bucket:

1. Each bucket member is compared with the bucket's hub (its smallest node), and union-find merges
   the matches. A near-duplicate group of any size costs about one comparison per member.
2. Only members still in different groups can produce further merges. Those outside their bucket's
   largest group are *outliers* (``strays`` in column names). If a bucket has few outliers, they are
   compared with all other members.
3. A bucket with many outliers is split into blocks of bounded size. Each task compares two blocks
   and returns only the merges that it found.
4. Before that, buckets with very many outliers, such as pages from one template, are pruned of
   texts that provably have too many unique shingles to match anything in the bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.jaccard import Similarity
from daymark.llm.ragged import Ragged
from daymark.llm.tasks import Columns, map_batches, apply_per_group
from daymark.operators.graphs import connected_components
from daymark.operators.joins import lookup_join
from daymark.sinks.results import stage

_EDGE_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class BucketSkewConfig:
    """Thresholds that select a bucket's comparison strategy. They affect cost, never results."""

    few_strays: int = 8
    mass_of_strays: int = 2_000
    block_rows: int = 256
    block_bytes: int = 1 << 20


def find_similar_groups(
    buckets: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    skew_config: BucketSkewConfig = BucketSkewConfig(),
) -> DataFrame:
    """Return ``node`` and ``component`` (its group's smallest node) for each node with a match.

    ``buckets`` has rows ``(key, node)``. ``fetch_texts`` adds ``text`` to a DataFrame of distinct
    nodes; it is called once, and only for nodes that share a bucket.
    """
    buckets = stage(buckets.distinct(), "buckets")
    texts = stage(
        fetch_texts(buckets.select("node").distinct()).select("node", "text"), "texts"
    )
    hubs = buckets.groupBy("key").agg(F.min("node").alias("hub"))
    hub_pairs = lookup_join(buckets, hubs, "key").where("node != hub")
    hub_edges = _verify_candidate_pairs(
        hub_pairs.selectExpr("node AS a", "hub AS b"), texts, similarity
    )
    groups = connected_components(hub_edges).select("node", "component")

    members = _get_unresolved_members(hub_pairs, texts, groups, skew_config)
    max_outliers = members.agg(F.max("strays")).first()[0]
    if max_outliers is None:
        return groups
    has_few_outliers = F.col("strays") <= skew_config.few_strays
    edges = _verify_candidate_pairs(
        _build_outlier_pairs(members.where(has_few_outliers)), texts, similarity
    )
    if max_outliers > skew_config.few_strays:
        needs_pruning = F.col("strays") > skew_config.mass_of_strays
        skewed = members.where(~has_few_outliers)
        if max_outliers > skew_config.mass_of_strays:
            candidates = _prune_unmatchable_members(
                skewed.where(needs_pruning), texts, similarity
            )
            skewed = skewed.where(~needs_pruning).unionByName(
                _flag_outliers(candidates, skew_config)
            )
        edges = edges.union(_merges_by_block(skewed, texts, similarity))
    return connected_components(edges.union(groups)).select("node", "component")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct pairs ``(a, b)`` whose texts meet the similarity threshold."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        is_similar = similarity.holds(batch["text_a"], batch["text_b"])
        return batch.select(["a", "b"]).filter(is_similar).columns

    with_text_a = lookup_join(pairs.distinct(), texts.toDF("a", "text_a"), "a")
    return map_batches(
        lookup_join(with_text_a, texts.toDF("b", "text_b"), "b"),
        verify_batch,
        _EDGE_SCHEMA,
    )


def _get_unresolved_members(
    hub_pairs: DataFrame,
    texts: DataFrame,
    groups: DataFrame,
    skew_config: BucketSkewConfig,
) -> DataFrame:
    """Return the non-hub members of buckets that still span multiple groups."""
    nodes = (
        texts.select("node", F.octet_length("text").alias("bytes"))
        .join(groups, "node", "left")
        .selectExpr("node", "coalesce(component, node) AS label", "bytes")
    )
    return _flag_outliers(lookup_join(hub_pairs, nodes, "node"), skew_config)


def _flag_outliers(members: DataFrame, skew_config: BucketSkewConfig) -> DataFrame:
    """Flag each bucket's outliers and compute its block counts. Drop buckets without outliers."""

    def block_count_sql(n_rows: str, n_bytes: str) -> str:
        n_blocks = f"greatest(({n_rows}) / {skew_config.block_rows}, ({n_bytes}) / {skew_config.block_bytes})"
        return f"least({n_rows}, ceil({n_blocks}))"

    members = stage(members.select("key", "node", "label", "bytes"), "members")
    bucket_stats = (
        members.groupBy("key", "label")
        .agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
        .groupBy("key")
        .agg(
            F.max(F.struct("rows", "label", "bytes")).alias("main"),
            F.sum("rows").alias("rows"),
            F.sum("bytes").alias("bytes"),
        )
        .where("rows > main.rows")
        .selectExpr(
            "key",
            "main.label AS main_label",
            "rows - main.rows AS strays",
            f"{block_count_sql('rows - main.rows', 'bytes - main.bytes')} AS stray_blocks",
            f"{block_count_sql('main.rows', 'main.bytes')} AS main_blocks",
        )
    )
    flagged = lookup_join(members, bucket_stats, "key").withColumn(
        "is_stray", F.expr("label != main_label")
    )
    return stage(flagged, "strays")


def _build_outlier_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with the outliers in its bucket that belong to other groups."""
    outliers = members.where("is_stray").selectExpr(
        "key", "node AS stray", "label AS stray_label"
    )
    return (
        lookup_join(members, outliers, "key")
        .where("NOT is_stray OR label < stray_label")
        .selectExpr("greatest(node, stray) AS a", "least(node, stray) AS b")
    )


def _merges_by_block(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each block of outliers with itself and with every later block in its bucket."""

    def compare_blocks(block_pair: pa.Table) -> Columns:
        block_pair = block_pair.sort_by("block")
        n_left = pc.sum(pc.equal(block_pair["block"], block_pair["low"])).as_py()
        texts = block_pair["text"].combine_chunks()
        labels = block_pair["label"].to_numpy()
        return similarity.merges(texts, labels, n_left).T

    block_sql = """if(is_stray, pmod(xxhash64(node), stray_blocks),
                  stray_blocks + pmod(xxhash64(node), main_blocks))"""
    paired_blocks_sql = "sequence(0, stray_blocks + if(is_stray, main_blocks, 0) - 1)"
    block_pairs = (
        lookup_join(members, texts, "node")
        .selectExpr(
            "key",
            "label",
            "text",
            f"{block_sql} AS block",
            f"explode({paired_blocks_sql}) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    return apply_per_group(
        block_pairs, ["key", "low", "high"], compare_blocks, _EDGE_SCHEMA
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members that cannot match a member of another group, in linear time.

    Uses an upper bound on Jaccard similarity: at best, a match contains all of the text's shingles
    that occur in any other group, and has the bucket's minimum number of group-exclusive shingles.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = similarity.sets(batch["text"])
        return (
            batch["node"],
            batch["label"],
            Ragged(sets.values.view("i8"), sets.sizes).to_arrow(),
        )

    nodes = members.select("node", "label").distinct().join(texts, "node")
    shingles = map_batches(
        nodes, shingle_batch, "node bigint, label bigint, shingles array<bigint>"
    )
    shingles = shingles.selectExpr(
        "node", "label", "size(shingles) AS size", "shingles"
    ).selectExpr("node", "label", "size", "explode_outer(shingles) AS shingle")
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(label) < max(label) AS spans_groups")
    )
    shared_counts = (
        lookup_join(shingles, shingle_flags.where("spans_groups"), "shingle", "semi")
        .groupBy("node", "size")
        .agg(F.count("*").alias("shared"))
    )
    members = stage(lookup_join(members, shared_counts, "node"), "overlaps")
    min_exclusive = members.groupBy("key").agg(
        F.expr("min(size - shared) AS fewest_own")
    )
    is_candidate = similarity.is_enough(
        F.col("shared"), F.expr("size + shared + fewest_own")
    )
    return lookup_join(members, min_exclusive, "key").where(is_candidate)
