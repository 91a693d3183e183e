"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords
such as "iban". A small parser then expands each anchor to the full candidate and validates it. No
parser rescans input it has already consumed, so the runtime is linear even on adversarial input
designed to cause regex backtracking. No shuffle is required.
"""

import re
import string
from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from airtally.llm.tables import sanitize_text
from airtally.llm.tasks import make_row_udf


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range a parser consumed and whether it passed validation."""

    start: int
    end: int
    valid: bool


_compile_ignore_case = partial(re.compile, flags=re.ASCII | re.IGNORECASE)

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = _compile_ignore_case(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_CHARACTERS = re.compile(r"[ ().0-9-]*")
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]{1,19}){1,3}\Z"
)
_MAX_ADDRESS_PREFIX_CHARS = 70
_USER_AND_PASSWORD = _compile_ignore_case(
    r"(?<=[a-z0-9]://)[^\s/@:]*+:[^\s/@]++(?=@[a-z0-9\[])"
)
_KEYWORD_SEPARATOR = _compile_ignore_case(
    r"""(?: ?(?:number|no\b\.?|nr\b\.?|id\b))?[ \t:=#"']{1,6}(?:is )?"""
)
_SECRET_ASSIGNMENT = re.compile(
    r"""(?: (?<=bearer)[ ] | (?:[_-]?(?:access|key|base)){0,2} ["']? [ \t]{0,4}[:=][ \t]{0,4} )
    ["']? ([^\s"',;]++)""",
    re.IGNORECASE | re.VERBOSE,
)
_IBAN = _compile_ignore_case(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
_IDENTIFIER = _compile_ignore_case(r"[a-z]{0,3}[0-9](?:[ -]?[0-9]){5,19}[a-z]?\b")
_NON_DIGIT = re.compile(r"[^0-9]")


def _parse_email(text: str, at: int, after: int, min_start: int) -> _ParseResult | None:
    start = at
    while start > min_start and text[start - 1] in _MAILBOX_CHARACTERS:
        start -= 1
    domain = start < at and _DOMAIN.match(text, after)
    return _ParseResult(start, domain.end(), True) if domain else None


def _parse_ip_address(text: str, at: int, after: int, min_start: int) -> _ParseResult:
    match = _DOTTED_NUMBERS.match(text, at)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return _ParseResult(at, match.end(), valid)


def _parse_card(text: str, at: int, after: int, min_start: int) -> _ParseResult:
    match = _GROUPED_DIGITS.match(text, at)
    digits = _NON_DIGIT.sub("", match[0])
    return _ParseResult(
        at, match.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(text: str, at: int, after: int, min_start: int) -> _ParseResult:
    number = _PHONE_CHARACTERS.match(text, at + 1)[0].rstrip(" ().-")
    return _ParseResult(
        at, at + 1 + len(number), 10 <= len(_NON_DIGIT.sub("", number)) <= 15
    )


def _parse_street_address(
    text: str, at: int, after: int, min_start: int
) -> _ParseResult | None:
    is_suffix = text[at + 1].isupper() and not text[after : after + 1].isalnum()
    prefix = is_suffix and _STREET_ADDRESS_PREFIX.search(
        text, max(at - _MAX_ADDRESS_PREFIX_CHARS, min_start), at
    )
    return _ParseResult(prefix.start(), after, True) if prefix else None


def _parse_url_credentials(
    text: str, at: int, after: int, min_start: int
) -> _ParseResult | None:
    match = _USER_AND_PASSWORD.match(text, after)
    return match and _ParseResult(*match.span(), True)


def _parse_iban(text: str, at: int, after: int, min_start: int) -> _ParseResult | None:
    match = _match_after_keyword(_IBAN, text, at, after)
    if not match:
        return None
    # The match may include trailing words, so use the checksum to find where the IBAN ends.
    for end in range(match.end(), match.start(), -1):
        candidate = text[match.start() : end].replace(" ", "")
        is_word_end = text[end - 1] != " " and not text[end : end + 1].isalnum()
        if is_word_end and len(candidate) >= 15 and _passes_mod_97(candidate):
            return _ParseResult(match.start(), end, True)
    return None


def _parse_identifier(
    text: str, at: int, after: int, min_start: int
) -> _ParseResult | None:
    match = _match_after_keyword(_IDENTIFIER, text, at, after)
    return match and _ParseResult(*match.span(), True)


def _parse_secret(
    text: str, at: int, after: int, min_start: int
) -> _ParseResult | None:
    match = _SECRET_ASSIGNMENT.match(text, after)
    if not match:
        return None
    value = match[1]
    has_digit_and_letter = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    return _ParseResult(*match.span(1), len(value) >= 8 and has_digit_and_letter)


def _match_after_keyword(
    pattern: re.Pattern, text: str, at: int, after: int
) -> re.Match | None:
    """Match ``pattern`` after a keyword and separator, if the keyword starts at a word boundary."""
    separator = (
        None if at and text[at - 1].isalnum() else _KEYWORD_SEPARATOR.match(text, after)
    )
    return separator and pattern.match(text, separator.end())


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


_SECRET_KEYWORDS = (
    "password,passwd,secret,token,bearer,api_key,api-key,api key,apikey,access_key"
)
_STREET_SUFFIXES = "street st avenue ave road rd lane drive boulevard blvd terrace"

# Maps each PII kind to its anchors and parser. A parser receives the text, the anchor's start and
# end offsets, and the offset up to which the text has already been consumed for that kind.
_PARSERS: dict[
    str, tuple[list[str], Callable[[str, int, int, int], _ParseResult | None]]
] = {
    "email": (["@"], _parse_email),
    "ip": (list(string.digits), _parse_ip_address),
    "card": (list(string.digits), _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "address": (
        [f" {suffix}" for suffix in _STREET_SUFFIXES.split()],
        _parse_street_address,
    ),
    "login": (["://"], _parse_url_credentials),
    "iban": (["iban"], _parse_iban),
    "account": (
        ["account", "acct", "routing", "konto", "compte", "cuenta"],
        _parse_identifier,
    ),
    "identity": (
        ["ssn", "social security", "passport", "tax id", "national id"],
        _parse_identifier,
    ),
    "secret": (_SECRET_KEYWORDS.split(","), _parse_secret),
}
PII_KINDS = tuple(_PARSERS)


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of :class:`Span` structs sorted by start and then by kind.

    The kinds, in order, are ``email``; ``ip`` (four octets up to 255); ``card`` (14 to 19 digits
    that pass the Luhn check); ``phone`` (a plus sign and 10 to 15 digits); ``address`` (house
    number and street, in English); ``login`` (URL credentials); and ``iban``, ``account``,
    ``identity`` and ``secret``, which require a preceding keyword. Spans of the same kind never
    overlap, and no part of an invalid candidate is rescanned. Null and empty texts have no spans.
    Returns one row per input row.
    """
    find_spans_udf = make_row_udf(
        find_spans, "array<struct<kind string, start int, end int>>"
    )
    return docs.withColumn("personal_data", find_spans_udf(sanitize_text(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Apply :func:`with_personal_data` and replace each span with a placeholder such as [EMAIL].

    Overlapping spans share the first span's placeholder. Null text becomes an empty string.
    """
    mask_udf = make_row_udf(_mask_spans, "string")
    return with_personal_data(docs, text).withColumn(
        text, mask_udf(sanitize_text(text), "personal_data")
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    spans = []
    consumed_until = dict.fromkeys(PII_KINDS, 0)
    # Lowercasing the bytes only affects A-Z, so character offsets are preserved.
    for last_index, (length, kinds) in _build_anchor_automaton().iter(
        text.encode().lower().decode()
    ):
        at = last_index + 1 - length
        for kind in kinds:
            if at < consumed_until[kind]:
                continue
            if result := _PARSERS[kind][1](
                text, at, last_index + 1, consumed_until[kind]
            ):
                consumed_until[kind] = result.end
                if result.valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, _) in _PARSERS.items():
        for anchor in anchors:
            _, existing_kinds = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*existing_kinds, kind)))
    automaton.make_automaton()
    return automaton


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += text[offset : span["start"]], f"[{span['kind'].upper()}]"
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]
