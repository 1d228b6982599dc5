"""Keyed surrogate values that preserve the type and format of the entities they replace.

An entity is represented only by a keyed fingerprint of its value and its *shape*: the non-sensitive
attributes that a surrogate preserves, such as an IBAN's country code or the gender of a name.
"""

import hmac
import ipaddress
import re
import string
from random import Random
from typing import NamedTuple

from daymark.llm.entities import (
    CARD,
    EMAIL,
    IBAN,
    IPV4,
    IPV6,
    KEY_PREFIXES,
    NAME,
    PHONE,
    SECRET,
    SSN,
    Mention,
    strip_non_alphanumeric,
    iban_remainder,
    luhn_checksum,
)
from daymark.llm.names import generate_name

# In a shape, each placeholder represents any character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "<": string.ascii_lowercase,
    ">": string.ascii_uppercase,
    "{": "абвгдежзиклмнопрстуфхцчшыэюя",
    "}": "αβγδεζηθικλμνξοπρστυφχψω",
    "^": "23456789",
    "~": "abcdef",
}
_PLACEHOLDER_BY_CHAR = {
    char: symbol for symbol in "#<>{}" for char in _ALPHABETS[symbol]
}
_OCTETS = {"#": range(1, 10), "##": range(10, 100), "###": range(100, 224)}
_NUMERIC_KINDS = (CARD, IBAN, PHONE, SSN)
_NATIONAL_DIGITS = 10
_TRUNK_PREFIX = "0"

# Number of collisions after which a format is considered exhausted and grows by another digit.
_ATTEMPTS_PER_SIZE = 8


class Entity(NamedTuple):
    """The identity shared by all mentions of an entity. It does not reveal the original value."""

    kind: str
    fingerprint: bytes
    shape: str


def identify_entity(key: bytes, text: str, mention: Mention) -> Entity:
    """Resolve a mention to its entity, ignoring spacing and, for addresses, letter case."""
    value = _canonicalize(mention.kind, text[mention.start : mention.end])
    shape = mention.name_shape or _infer_shape(mention.kind, value)
    return Entity(mention.kind, fingerprint(key, value), shape)


def fingerprint(key: bytes, value: str) -> bytes:
    """Compute a truncated HMAC-SHA256 of an entity value or a surrogate."""
    return hmac.digest(key, b"value " + value.encode(), "sha256")[:16]


def generate_surrogate(key: bytes, entity: Entity, attempt: int) -> str:
    """Generate a deterministic surrogate for this attempt, unpredictable without the key."""
    seed = b"surrogate %b %d %b" % (entity.fingerprint, attempt, entity.shape.encode())
    rng = Random(hmac.digest(key, seed, "sha256"))
    extra_digits = attempt // _ATTEMPTS_PER_SIZE
    if entity.kind == NAME:
        return generate_name(entity.shape, attempt, rng)
    if entity.kind == IPV4 and extra_digits < 2:
        octets = [
            range(1, 224) if extra_digits else _OCTETS[part]
            for part in entity.shape.split(".")
        ]
        return ".".join(str(rng.choice(choices)) for choices in octets)
    if entity.kind in (IPV4, IPV6):
        return str(ipaddress.ip_network("2001:db8::/32")[rng.getrandbits(96)])

    value = "".join(
        rng.choice(_ALPHABETS.get(symbol, symbol))
        for symbol in entity.shape + "#" * extra_digits
    )
    if entity.kind == EMAIL:
        return value[len(entity.shape) :] + value[: len(entity.shape)]
    if entity.kind == CARD:
        return f"{value[:-1]}{-luhn_checksum(value[:-1] + '0') % 10}"
    if entity.kind == IBAN:
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02}{value[4:]}"
    return value


def format_surrogate(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's spacing, punctuation and dialling prefix to a surrogate."""
    if kind not in _NUMERIC_KINDS:
        return surrogate
    chars = list(original)
    length = len(_canonicalize(kind, original))
    positions = [pos for pos, char in enumerate(original) if char.isalnum()]
    for pos, char in zip(positions[-length:], surrogate):
        chars[pos] = char
    return "".join(chars) + surrogate[length:]


def _canonicalize(kind: str, original: str) -> str:
    if kind == PHONE:
        digits = strip_non_alphanumeric(original)
        if (
            original.startswith("+")
            and len(digits) <= _NATIONAL_DIGITS + 1
            and digits[0] != "1"
        ):
            return digits[2:]
        return digits.removeprefix(_TRUNK_PREFIX)[-_NATIONAL_DIGITS:]
    if kind in _NUMERIC_KINDS:
        return strip_non_alphanumeric(original)
    if kind == IPV6:
        return str(ipaddress.ip_address(original))
    return original.lower() if kind == EMAIL else original


def _infer_shape(kind: str, value: str) -> str:
    if kind == EMAIL:
        # example.org is reserved, so a surrogate can never be a real email address.
        user, _, domain = value.partition("@")
        return f"{_to_placeholders(user)}@{_to_placeholders(domain.partition('.')[0])}.example.org"
    if kind == SECRET:
        if re.fullmatch("[0-9a-f]+", value):
            return _to_placeholders(value).replace("<", "~")
        prefix = re.match(f"(?:{KEY_PREFIXES})?", value)[0]
        return prefix + re.sub(
            "[^#<>{}._-]", "#", _to_placeholders(value[len(prefix) :])
        )
    if kind == IPV6:
        return ""
    shape_prefix = {CARD: value[0], IBAN: value[:2], PHONE: "^", SSN: "9"}.get(kind, "")
    return shape_prefix + _to_placeholders(value[len(shape_prefix) :])


def _to_placeholders(value: str) -> str:
    return "".join(
        _PLACEHOLDER_BY_CHAR.get(char, "<" if char.isalnum() else char)
        for char in value
    )
