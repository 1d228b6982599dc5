"""Find locality-sensitive hashing (LSH) buckets that contain more than one node.

Each node has dozens of bucket keys, nearly all unique. One row per key would be the job's largest
shuffle, so keys are packed into binary columns and shuffled as one row per key range.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daymark.llm.ragged import Ragged, find_runs
from daymark.llm.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    apply_per_group,
    map_stream,
    split_batches,
)
from daymark.session import get_shuffle_partitions

KEYS_PER_SHARD = 250_000
_GATHERED_BYTES = 4 << 20


def find_shared_buckets(
    rows: DataFrame, keys_fn: Callable[[pa.RecordBatch], pa.ListArray], n_keys: int
) -> DataFrame:
    """Return ``(key, node)`` rows for keys shared by distinct nodes, possibly with duplicates.

    ``rows`` must have a ``node`` column and is scanned once. ``keys_fn`` returns the keys for each
    row of a batch. ``n_keys`` is the total key count, used to choose the number of shards.
    """
    shards = max(
        4 * get_shuffle_partitions(rows.sparkSession), n_keys // KEYS_PER_SHARD
    )

    def shard_batches(batches: Batches) -> Iterator[Columns]:
        keyed = (
            {"node": batch["node"], "keys": keys_fn(batch)}
            for batch in split_batches(batches)
        )
        return _partition_by_shard(map(pa.record_batch, keyed), shards)

    packed_entries = map_stream(
        rows, shard_batches, "shard bigint, keys binary, nodes binary"
    )
    return apply_per_group(
        packed_entries, ["shard"], _filter_shared_entries, "key bigint, node bigint"
    )


def _partition_by_shard(batches: Batches, shards: int) -> Iterator[Columns]:
    """Pack entries by shard, salting hot keys across all shards to avoid skew.

    Each batch leaves at most three entries per key unsalted. If a key has more, two go to its
    primary shard, which is enough to detect that it is shared. The rest go together to a salted
    shard, where they are also detected as shared.
    """
    for batch in coalesce_batches(batches, _GATHERED_BYTES):
        nodes, row_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        node_keys = Ragged.from_arrow(batch["keys"].take(row_indices))
        order = np.argsort(node_keys.values)
        keys, nodes = node_keys.values[order], np.repeat(nodes, node_keys.sizes)[order]

        starts, sizes = find_runs(keys)
        run_start = np.repeat(starts, sizes)
        needs_salt = np.repeat(sizes > 3, sizes) & (
            np.arange(len(keys)) - run_start >= 2
        )
        shard_keys = np.where(needs_salt, keys * (nodes[run_start] | 1), keys)
        shard = (shard_keys >> 32) * shards >> 32

        order = np.argsort(shard, kind="stable")
        starts, sizes = find_runs(shard[order])
        packed = (
            [part.tobytes() for part in Ragged(col[order], sizes)]
            for col in (keys, nodes)
        )
        yield shard[order[starts]], *packed


def _filter_shared_entries(shard: pa.Table) -> Columns:
    keys, nodes = (
        np.frombuffer(b"".join(shard[name].to_pylist()), np.int64)
        for name in ("keys", "nodes")
    )
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    starts, sizes = find_runs(keys)
    has_multiple_nodes = np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(
        nodes, starts
    )
    is_shared = np.repeat(has_multiple_nodes, sizes)
    return keys[is_shared], nodes[is_shared]
