"""Read and write a tokenized corpus as compressed binary files sorted by document id.

File layout: ``MAGIC``; the document and block counts; a document table and the block sizes,
prefixed with their CRC-32; and the blocks themselves (see ``token_blocks``). A document may span
blocks but not files. The folder's manifest defines the file order.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.llm import task_files
from daymark.llm.ragged import Ragged
from daymark.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    coalesce_batches,
    map_stream,
    split_batches,
)
from daymark.llm.token_blocks import (
    ID_TYPE,
    decode_blocks,
    encode_blocks,
    add_checksum,
    verify_and_strip_checksum,
)
from daymark.llm.word_tokenizer import text_encoder
from daymark.sinks.workspace import unique_name
from daymark.sources import files

MAGIC = b"DMTOK\x00\x01\n"
TOKENS_PER_FILE = 8_000_000

_HEADER = struct.Struct(f"<{len(MAGIC)}sII")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("is_unnamed", "?"), ("n_tokens", "<u4")]
)
_BLOCK_SIZE_DTYPE = np.dtype("<u4")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_json: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new folder.

    ``tokenizer_json`` is the content of a tokenizer file. Each task buffers about
    ``tokens_per_file`` ids. Null or empty texts produce only ``eos_id``, and no text is truncated.
    All rows are written, including duplicates, sorted by ``doc_id`` (nulls last) and then by text.
    Other columns are ignored, and an empty input produces no token files.
    """
    folder = task_files.create_output_folder(documents.sparkSession, folder)
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text"]
    sorted_documents = (
        documents.selectExpr("doc_id", "binary(coalesce(text, '')) AS text")
        .repartitionByRange(sort_keys[0], F.substring("text", 1, 32))
        .sortWithinPartitions(*sort_keys)
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        tokenized = (
            _tokenize_batch(chunk, tokenizer_json, eos_id)
            for chunk in split_batches(batches)
        )
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for file_idx, batch in enumerate(
            coalesce_batches(tokenized, tokens_per_file * ID_TYPE.itemsize)
        ):
            file_name = f"{unique_name(f'part-{partition_id:06}-{file_idx:04}')}.tokens"
            ids = Ragged.from_arrow(batch["ids"])
            with task_files.create_file(f"{folder}/{file_name}") as file:
                n_bytes = file.write(_serialize_token_file(batch["doc_id"], ids))
            yield zip(
                (
                    file_name,
                    partition_id,
                    token_offset,
                    len(ids),
                    len(ids.values),
                    n_bytes,
                )
            )
            token_offset += len(ids.values)

    schema = """file string, part int, start_in_part bigint,
                n_documents bigint, n_tokens bigint, n_bytes bigint"""
    task_files.write_manifest(
        map_stream(sorted_documents, write_partition, schema), folder
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the EOS id. A corrupt or truncated file fails the job.
    """
    manifest = task_files.read_manifest(spark, folder)
    # This unpartitioned window only holds one row per task that wrote files.
    running_total = F.sum("n_tokens").over(Window.orderBy("part"))
    partition_offsets = (
        manifest.groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("part", (running_total - F.col("n_tokens")).alias("part_start"))
    )
    file_offsets = manifest.join(partition_offsets, "part").selectExpr(
        "file", "part_start + start_in_part AS start"
    )
    return map_stream(
        task_files.repartition_by_file(file_offsets),
        partial(_read_files, folder=files.qualify_path(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer_json: str, eos_id: int
) -> pa.RecordBatch:
    ids = text_encoder(tokenizer_json)(batch["text"].to_pylist())
    ids = Ragged(np.insert(ids.values, ids.offsets()[1:], eos_id), ids.sizes + 1)
    return pa.record_batch([batch["doc_id"], ids.to_arrow()], names=["doc_id", "ids"])


def _serialize_token_file(doc_ids: pa.Array, ids: Ragged) -> bytes:
    documents = np.empty(len(ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["is_unnamed"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
    )
    documents["n_tokens"] = ids.sizes
    blocks = encode_blocks(ids.values)
    metadata = (
        documents.tobytes()
        + np.array([len(block) for block in blocks], _BLOCK_SIZE_DTYPE).tobytes()
    )
    return b"".join(
        [
            _HEADER.pack(MAGIC, len(documents), len(blocks)),
            add_checksum(metadata),
            *blocks,
        ]
    )


def _parse_token_file(content: bytes) -> tuple[pa.Array, Ragged]:
    magic, n_documents, n_blocks = _HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    doc_table_bytes = n_documents * _DOCUMENT_DTYPE.itemsize
    data_offset = (
        _HEADER.size
        + len(add_checksum(b""))
        + doc_table_bytes
        + n_blocks * _BLOCK_SIZE_DTYPE.itemsize
    )
    metadata = verify_and_strip_checksum(content[_HEADER.size : data_offset])
    documents = np.frombuffer(metadata[:doc_table_bytes], _DOCUMENT_DTYPE)
    block_ends = (
        np.cumsum(
            np.frombuffer(metadata[doc_table_bytes:], _BLOCK_SIZE_DTYPE), dtype=np.int64
        )
        + data_offset
    )
    ids = decode_blocks(
        [content[start:end] for start, end in pairwise([data_offset, *block_ends])]
    )
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["is_unnamed"].copy())
    return doc_ids, Ragged(ids, documents["n_tokens"].astype(np.int64))


def _read_files(batches: Batches, folder: str) -> Iterator[Columns]:
    for batch in batches:
        for entry in batch.to_pylist():
            with task_files.open_file(f"{folder}/{entry['file']}") as file:
                doc_ids, ids = _parse_token_file(file.read())
            token_offsets = entry["start"] + ids.offsets()[:-1]
            byte_offsets = pa.array(
                ids.offsets() * ID_TYPE.itemsize, pa.int32()
            ).buffers()[1]
            buffers = [None, byte_offsets, pa.py_buffer(ids.values)]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
            output_batch = pa.record_batch(
                [doc_ids, token_offsets, ids.sizes, packed_ids], names=list("abcd")
            )
            yield from (
                chunk.columns
                for chunk in split_batches([output_batch], 8 * CHUNK_BYTES)
            )
