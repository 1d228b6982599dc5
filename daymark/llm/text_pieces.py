"""Split text into the pre-tokens that a byte-level tokenizer encodes independently."""

import re
import sys
import unicodedata
from functools import cache

import regex
from tokenizers.pre_tokenizers import ByteLevel

# Matches contractions, runs of letters, digits or symbols (optional leading space), and whitespace.
_PRETOKEN_PATTERN = (
    " ?[{L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Matches anything outside the stable, fully assigned blocks: Latin to Cyrillic, common punctuation.
_MAYBE_RECENT_UNICODE = re.compile("[^\x00-ͷΆ-ΊΎ-ΡΣ-ԯ -⁤]")


def pretokenize(text: str) -> list[str]:
    """Split a text into pre-tokens that concatenate back to the original."""
    get_pattern = (
        _compile_tokenizers_compatible_pattern
        if _MAYBE_RECENT_UNICODE.search(text)
        else _compile_stable_unicode_pattern
    )
    return get_pattern().findall(text)


@cache
def _compile_stable_unicode_pattern() -> re.Pattern:
    """Compile the pattern with expanded classes, so matching a character is one table lookup."""
    stable_chars = _MAYBE_RECENT_UNICODE.sub("", "".join(map(chr, range(1 << 16))))
    class_chars = {
        name: "".join(regex.findall(pattern, stable_chars))
        for name, pattern in _CHAR_CLASSES.items()
    }
    return re.compile(
        _PRETOKEN_PATTERN.format(
            **{name: re.escape(chars) for name, chars in class_chars.items()}
        )
    )


@cache
def _compile_tokenizers_compatible_pattern() -> regex.Pattern:
    """Compile the pattern using only the letters and digits that ``tokenizers`` recognizes.

    ``regex`` and ``tokenizers`` use different Unicode versions, which must not affect token ids.
    """
    pretokenizer = ByteLevel(add_prefix_space=False)
    unknown_chars = "".join(
        char
        for char in regex.findall(
            r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
        )
        if unicodedata.category(char) == "Cn"
        and len(pretokenizer.pre_tokenize_str(f"!{char}")) == 1
    )
    if not unknown_chars:
        return regex.compile(_PRETOKEN_PATTERN.format(**_CHAR_CLASSES))
    range_starts = [
        char for char in unknown_chars if chr(ord(char) - 1) not in unknown_chars
    ]
    range_ends = [
        char for char in unknown_chars if chr(ord(char) + 1) not in unknown_chars
    ]
    ranges = "".join(f"{start}-{end}" for start, end in zip(range_starts, range_ends))
    classes = _CHAR_CLASSES | {
        name: f"[{_CHAR_CLASSES[name]}--[{ranges}]]" for name in "LN"
    }
    return regex.compile(_PRETOKEN_PATTERN.format(**classes), regex.VERSION1)
