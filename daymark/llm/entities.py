"""Detection of personally identifiable information (PII) and secrets in text."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from daymark.llm.names import FAMILY, GENDER_BY_NAME, GIVEN, TITLES, name_shape

EMAIL = "email"
SECRET = "secret"
IBAN = "iban"
CARD = "card"
SSN = "ssn"
IPV6 = "ipv6"
IPV4 = "ipv4"
PHONE = "phone"
NAME = "name"


class Mention(NamedTuple):
    """An entity's span in code points. Names also carry a shape inferred from their context."""

    start: int
    end: int
    kind: str
    name_shape: str = ""


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def strip_non_alphanumeric(text: str) -> str:
    """Remove all non-alphanumeric characters, such as spaces and punctuation."""
    return "".join(filter(str.isalnum, text))


def _is_card(text: str) -> bool:
    """Check for a card number. Any 16 digits pass, since a mistyped number is still sensitive."""
    digits = strip_non_alphanumeric(text)
    return len(digits) == 16 or digits[0] in "3456" and not luhn_checksum(digits)


def _is_ip_address(text: str) -> bool:
    try:
        return not ipaddress.ip_address(text).is_unspecified
    except ValueError:
        return False


# Well-known prefixes of access keys and JWTs, and keywords that precede a secret.
KEY_PREFIXES = (
    "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|eyJ"
)
_SECRET_WORD = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
_NOT_IN_NUMBER = r"(?<!\w|\d[.,-])"
_NUMBER_ENDS = r"(?!\w|[.,-]\d)"

# (kind, pattern, validator), in order of precedence. The named group ``it`` captures the entity.
_RULES: list[tuple[str, str, Callable[[str], object]]] = [
    (
        EMAIL,
        r"(?<![\w%+-])(?P<it>[\w%+-][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,})",
        bool,
    ),
    (SECRET, rf"\b(?P<it>(?:{KEY_PREFIXES})[\w-]{{16,}}(?:\.[\w-]{{16,}})*)", bool),
    (
        SECRET,
        rf"""{_SECRET_WORD}(?P<it>[^\s"'<>\0]{{7,}}[\w=])""",
        lambda text: not text.isalpha(),
    ),
    (
        IBAN,
        r"\b(?P<it>[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        lambda text: iban_remainder(strip_non_alphanumeric(text)) == 1,
    ),
    (
        CARD,
        rf"(?=\d){_NOT_IN_NUMBER}(?P<it>\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}"
        rf"|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_ENDS}",
        _is_card,
    ),
    (SSN, rf"(?=\d){_NOT_IN_NUMBER}(?P<it>\d{{3}}-\d\d-\d{{4}}){_NUMBER_ENDS}", bool),
    (
        IPV6,
        r"(?i)(?<![\w:])(?P<it>[23f][\da-f]{3}(?:::?[\da-f]{1,4}){1,7})(?![\w:])",
        _is_ip_address,
    ),
    (IPV4, r"(?<!\w|\d\.)(?P<it>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)", _is_ip_address),
    (
        PHONE,
        rf"(?=[\d(+]){_NOT_IN_NUMBER}(?P<it>"
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d"
        r"|(?<!\d )0[1-9](?:(?:[ .]\d\d){4}|\d{1,3}[ /]\d{3,4} ?\d{3,4})(?![ .,-]\d)"
        r")(?!\w)",
        bool,
    ),
]
_COMPILED_RULES = [
    (kind, regex.compile(pattern, 0 if kind == EMAIL else regex.ASCII), is_valid)
    for kind, pattern, is_valid in _RULES
]

_TITLE = "|".join(TITLES)
_KNOWN = "|".join(GENDER_BY_NAME)
_PROPER_NOUN = r"(?:(?:O'|Mc)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?|[ऀ-ॣ]+)"
_PERSON = regex.compile(
    rf"\b(?:(?:(?P<title>{_TITLE})\.? ){{1,3}}(?:(?P<given>{_PROPER_NOUN}) )?|(?P<given>{_KNOWN}) )"
    rf"(?:\p{{Lu}}\. )?(?P<family>{_PROPER_NOUN})\b"
)
_ANY_NAME = regex.compile(rf"\b{_PROPER_NOUN}\b")

# Matches every text containing an entity. Arrow runs it in linear time to filter out the rest.
ENTITY_PREFILTER_PATTERN = (
    rf"@|\d[ .:()-]*\d|(?i:[23f][\da-f]{{3}}:)|{KEY_PREFIXES}|{_SECRET_WORD}"
    rf"|(?:{_TITLE}|{_KNOWN})\.? [\p{{Lu}}\p{{Devanagari}}]"
)


def find_mentions(text: str) -> list[Mention]:
    """Return all entity mentions, sorted by position. Mentions never overlap."""
    mentions = []
    for kind, pattern, is_valid in _COMPILED_RULES:
        matches = (match for match in pattern.finditer(text) if is_valid(match["it"]))
        found = [Mention(*match.span("it"), kind) for match in matches]
        text = replace_mentions(
            text, found, ["\0" * (mention.end - mention.start) for mention in found]
        )
        mentions += found
    return sorted([*mentions, *_find_name_mentions(text)])


def replace_mentions(
    text: str, mentions: list[Mention], replacements: list[str]
) -> str:
    """Replace each mention in the text. ``mentions`` must be sorted by position."""
    parts, offset = [], 0
    for mention, replacement in zip(mentions, replacements):
        parts += [text[offset : mention.start], replacement]
        offset = mention.end
    return "".join([*parts, text[offset:]])


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names by a title or known given name, and yield every occurrence of their parts."""
    shapes = {}
    for person in _PERSON.finditer(text):
        for role in (GIVEN, FAMILY):
            if person[role]:
                shapes.setdefault(
                    person[role], name_shape(person[role], role, person["title"])
                )
    if shapes:
        for match in _ANY_NAME.finditer(text):
            if match[0] in shapes:
                yield Mention(*match.span(), NAME, shapes[match[0]])
