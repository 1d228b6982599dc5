"""Cluster account rows that share a uuid, mobile number or email address."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.audience.pairing import (
    join_account_platforms,
    explode_platforms_with_overall,
)
from daymark.defaults import COUNTED_TYPES
from daymark.functions.contacts import normalize_email, normalize_mobile
from daymark.operators.graphs import connected_components, build_star_edges
from daymark.sinks.results import save
from daymark.sinks.workspace import new_work_folder
from daymark.sources.tables import DEVICES, USERS, read_table


def extract_identity_keys(users: DataFrame) -> DataFrame:
    """Return up to three ``(node, key)`` rows per account row: its id and a type-prefixed key."""
    keys = F.array(
        F.expr("concat('u', nullif(uuid, ''))"),
        F.concat(F.lit("m"), normalize_mobile()),
        F.concat(F.lit("e"), normalize_email()),
    )
    return users.select(
        F.col("id").alias("node"), F.explode(keys).alias("key")
    ).dropna()


def with_clusters(users: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the minimum id in the row's connected component) and ``cluster_size``.

    Most rows share no keys, so they are excluded from the graph and become singleton clusters.
    """
    components = connected_components(build_star_edges(extract_identity_keys(users)))
    return users.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        *users.columns,
        F.expr("coalesce(component, id) AS cluster_id"),
        F.expr("coalesce(size, 1) AS cluster_size"),
    )


def count_platform_identities(
    users: DataFrame, devices: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Count distinct accounts, contacts and clusters per device type and overall."""
    unpivot_expr = "posexplode(array(uuid, contact, string(cluster_id))) AS (unit, key)"
    counts_by_mask = (
        join_account_platforms(with_clusters(users), devices, device_types)
        .selectExpr("platforms", unpivot_expr)
        .groupBy("unit", "key")
        .agg(F.expr("bit_or(platforms) AS platforms"))
        .groupBy("unit", "platforms")
        .count()
    )
    zero_count_row = users.sparkSession.sql("VALUES (0, 0L, 0L)")
    return (
        explode_platforms_with_overall(
            counts_by_mask.union(zero_count_row), device_types
        )
        .groupBy("device_type")
        .agg(
            F.expr("sum(if(unit = 0, count, 0)) AS accounts"),
            F.expr("sum(if(unit = 1, count, 0)) AS contacts"),
            F.expr("sum(if(unit = 2, count, 0)) AS people"),
        )
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve account identities and write the mapping from row id to cluster."""
    clustered = with_clusters(read_table(spark, data_dir, USERS))
    mapping = clustered.select("id", "cluster_id", "cluster_size")
    return save(mapping, output or new_work_folder(spark, "identity_clusters"))


def report_platform_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of resolved identities, contacts and accounts per platform."""
    return count_platform_identities(
        read_table(spark, data_dir, USERS), read_table(spark, data_dir, DEVICES)
    )
