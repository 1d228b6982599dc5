"""Persistent identity clusters, updated incrementally as accounts register."""

from pyspark.sql import DataFrame, SparkSession

from daymark.identity.clusters import extract_identity_keys
from daymark.operators.graphs import (
    connected_components,
    compute_key_hubs,
    build_star_edges,
)
from daymark.operators.joins import lookup_join
from daymark.sinks.results import save
from daymark.sinks.tables import AppendTable, KeyedTable
from daymark.sinks.workspace import new_work_folder


class IdentityStore:
    """Stores the mapping from row id to cluster, and an index from key to a representative row.

    Updates do not reprocess existing accounts. The index identifies the clusters affected by new
    rows, and each is contracted to a single node, so the graph scales with the size of the update.
    DataFrames are materialized before being joined to the stored tables, so a small update scans
    those tables without shuffling them. The mapping always matches a full recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._mapping = KeyedTable(
            spark, f"{folder}/mapping", "id bigint, cluster_id bigint", ["id"]
        )
        self._index = AppendTable(spark, f"{folder}/keys", "key string, id bigint")

    def read(self) -> DataFrame:
        """Return a snapshot of the current mapping, unaffected by later updates."""
        return self._mapping.read()

    def add(self, users: DataFrame) -> None:
        """Add account rows and merge the clusters that they connect.

        This is idempotent, and retrying with the same rows completes an interrupted update.
        """
        work_dir = new_work_folder(self._spark, "identity_update")
        memberships = extract_identity_keys(users)
        key_hubs = save(compute_key_hubs(memberships), f"{work_dir}/keys")
        known_keys = save(
            self._index.read().join(key_hubs, "key"), f"{work_dir}/known_keys"
        )
        cluster_edges = known_keys.join(self.read(), "id").select("cluster_id", "hub")
        edges = (
            build_star_edges(memberships, key_hubs).union(cluster_edges).where("a != b")
        )
        reassigned = connected_components(edges).where("node != component")
        cluster_remap = save(
            reassigned.selectExpr("node AS cluster_id", "component"),
            f"{work_dir}/moves",
        )

        new_rows = users.selectExpr("id", "id AS cluster_id").join(
            self._mapping.read_matching(users, ["id"]), "id", "anti"
        )
        self._mapping.upsert(
            lookup_join(new_rows, cluster_remap, "cluster_id", "left")
            .unionByName(lookup_join(self.read(), cluster_remap, "cluster_id"))
            .selectExpr("id", "coalesce(component, cluster_id) AS cluster_id")
        )
        self._index.append(
            key_hubs.join(known_keys, "key", "anti").withColumnRenamed("hub", "id")
        )
        self._index.compact(order=["key"])


def get_cluster_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new or reassigned rows in ``after``, with their ``old_cluster_id``."""
    return (
        before.withColumnRenamed("cluster_id", "old_cluster_id")
        .join(after, "id", "right")
        .where("NOT old_cluster_id <=> cluster_id")
    )
