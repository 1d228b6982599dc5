"""Encode token ids as range-coded blocks that can be verified and decoded independently.

Block layout (little-endian): CRC-32 of the rest of the block; CRC-32 of the ids as 32-bit integers;
id count, distinct id count and bytes per distinct id; the distinct ids in order of first
occurrence; and the range coder's output words.
"""

import struct
from collections.abc import Sequence
from zlib import crc32

import numpy as np

from daymark.llm.context_mixing import MAX_BLOCK, MixingModel
from daymark.llm.ragged import Ragged
from daymark.llm.range_coder import RangeDecoder, RangeEncoder

ID_TYPE = np.dtype("<u4")

_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<IHHB")


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum verification."""


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Split ids into blocks of ``MAX_BLOCK`` and encode them together. The last may be shorter."""
    ids = ids.astype(ID_TYPE, copy=False)
    chunks = [ids[start : start + MAX_BLOCK] for start in range(0, len(ids), MAX_BLOCK)]
    if not chunks:
        return []
    alphabets, symbols = _dictionary_encode(chunks, int(ids.max()) + 1)
    model = MixingModel(
        np.array([len(alphabet) for alphabet in alphabets]), len(symbols)
    )
    encoder = RangeEncoder(len(chunks), len(symbols))
    for step_symbols in symbols:
        total = model.predict()
        encoder.put(*model.accept(step_symbols), total)
    return list(map(_serialize_block, chunks, alphabets, encoder.finish()))


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode any subset of the blocks from one encoding and return their concatenated ids."""
    if not blocks:
        return np.empty(0, ID_TYPE)
    checksums, sizes, alphabets, words = zip(*map(_deserialize_block, blocks))
    model = MixingModel(np.array([len(alphabet) for alphabet in alphabets]), max(sizes))
    decoder = RangeDecoder(Ragged.of(words, np.uint32))
    symbols = np.empty((max(sizes), len(blocks)), np.int16)
    for step_symbols in symbols:
        step_symbols[:] = model.locate(decoder.peek(model.predict()))
        decoder.take(*model.accept(step_symbols))

    ids = Ragged(np.empty(sum(sizes), ID_TYPE), np.array(sizes))
    for chunk, alphabet, indices, checksum in zip(
        ids, alphabets, _blocked_transpose(symbols), checksums
    ):
        chunk[:] = alphabet.take(indices[: len(chunk)])
        if crc32(chunk) != checksum:
            raise CorruptBlockError("a block decodes to other ids than were written")
    return ids.values


def add_checksum(payload: bytes) -> bytes:
    """Prefix the payload with its CRC-32."""
    return _CHECKSUM.pack(crc32(payload)) + payload


def verify_and_strip_checksum(block: bytes) -> bytes:
    """Verify a block's CRC-32 prefix and return its payload."""
    payload = block[_CHECKSUM.size :]
    if not payload or block[: _CHECKSUM.size] != _CHECKSUM.pack(crc32(payload)):
        raise CorruptBlockError("a block is damaged or cut off")
    return payload


def _dictionary_encode(
    chunks: list[np.ndarray], vocab_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's alphabet and a matrix of alphabet indices with one column per block.

    A short final block is padded with its first symbol; the decoder discards the padding.
    """
    alphabets = []
    symbols = np.zeros((len(chunks), len(chunks[0])), np.int16)
    positions = np.arange(MAX_BLOCK, dtype=np.int16)
    lookup = np.full(vocab_size, MAX_BLOCK, np.int16)
    for chunk, indices in zip(chunks, symbols):
        chunk = chunk.astype(np.intp)
        np.minimum.at(lookup, chunk, positions[: len(chunk)])
        alphabet = chunk[lookup.take(chunk) == positions[: len(chunk)]]
        lookup[alphabet] = positions[: len(alphabet)]
        indices[: len(chunk)] = lookup.take(chunk)
        lookup[alphabet] = MAX_BLOCK
        alphabets.append(alphabet.astype("<u2" if vocab_size <= 1 << 16 else "<u4"))
    return alphabets, _blocked_transpose(symbols)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in tiles that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 128):
        result[:, start : start + 128] = matrix[start : start + 128].T
    return result


def _serialize_block(ids: np.ndarray, alphabet: np.ndarray, words: np.ndarray) -> bytes:
    header = _HEADER.pack(crc32(ids), len(ids), len(alphabet), alphabet.itemsize)
    return add_checksum(header + alphabet.tobytes() + words.tobytes())


def _deserialize_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    payload = verify_and_strip_checksum(block)
    checksum, size, alphabet_size, bytes_per_id = _HEADER.unpack_from(payload)
    alphabet = np.frombuffer(payload, f"<u{bytes_per_id}", alphabet_size, _HEADER.size)
    words = np.frombuffer(payload, "<u4", offset=_HEADER.size + alphabet.nbytes)
    return checksum, size, alphabet, words
