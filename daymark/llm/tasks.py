"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import daymark
from daymark.sinks.workspace import new_work_folder
from daymark.sources import files

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of at most ``chunk_bytes``; it returns the columns of ``schema``."""
    return map_stream(
        df, lambda batches: map(func, split_batches(batches, chunk_bytes)), schema
    )


def map_stream(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batch iterator; it yields the columns of ``schema``."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def process_partition(batches: Batches) -> Batches:
        _enable_memory_reuse()
        yield from map(build_batch, func(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def apply_per_group(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. Groups are held in memory, so callers must bound their size."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Recursively halve batches larger than ``max_bytes``. A single row is never split."""
    for batch in batches:
        if batch.nbytes > max_bytes and (mid := len(batch) // 2):
            yield from split_batches([batch[:mid], batch[mid:]], max_bytes)
        elif len(batch):
            yield batch


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Batches:
    """Concatenate consecutive batches to at least ``min_bytes``; the last one may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _enable_memory_reuse() -> None:
    """Avoid the page faults caused by requesting fresh memory from the kernel for every chunk.

    The C allocator retains freed blocks for reuse, up to the size of the largest one freed so far.
    """
    np.empty(30 << 20, np.uint8)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _distribute_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


@cache
def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was submitted with the job as an archive."""
    package_dir = Path(daymark.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = files.qualify_path(spark, f"{new_work_folder(spark, 'library')}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
