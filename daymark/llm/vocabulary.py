"""Helpers for tokenizer files in the JSON format of the ``tokenizers`` library."""

import os
from pathlib import Path

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_SYMBOL = {byte: byte for byte in _PRINTABLE_BYTES} | {
    b: 256 + n for n, b in enumerate(_UNPRINTABLE_BYTES)
}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """Read a tokenizer file as a JSON string from ``folder`` (default: ``$TOKENIZER_DIR``).

    Operators ship this string to their tasks, so executors do not need access to the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text("utf-8")


def to_symbols(raw_bytes: bytes) -> str:
    """Encode bytes as byte-level vocabulary symbols."""
    return raw_bytes.decode("latin-1").translate(_BYTE_TO_SYMBOL)


def from_symbols(symbols: str) -> bytes:
    """Decode a byte-level vocabulary entry to bytes."""
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")
