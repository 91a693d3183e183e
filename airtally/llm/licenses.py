"""Licence detection using prioritised signature rules.

A keyword prefilter selects a few candidate rules for each text, and only their regexes are run.
Where detections overlap, stronger evidence suppresses weaker, and a longer detection suppresses one
that it contains. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm import license_signatures
from airtally.llm.tables import sanitize_text, with_struct_fields
from airtally.llm.tasks import make_row_udf

# Signatures and confidence for each evidence type. Confidence also determines priority.
_EVIDENCE = {
    "tag": (license_signatures.TAGS, 1.0),
    "passage": (license_signatures.PASSAGES, 0.95),
    "version": (license_signatures.VERSIONS, 0.9),
    "name": (license_signatures.NAMES, 0.7),
    "phrase": (license_signatures.PHRASES, 0.5),
}
_SHORTHANDS = {
    r"\blicense(?=d?\b)": "licen[cs]e",
    " ~ ": "(?: [^ ]+){0,5}? ",
    "#": "(?: version | ver | v | v| )",
}
_KEYWORD = re.compile(r"\b[0-9]*[A-Z][A-Z0-9]*\b")
_WORD_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_DETECTION = (
    "struct<label string, evidence string, confidence double, start long, end long,"
    " suppressed boolean>"
)


class Rule(NamedTuple):
    """A compiled signature, matched against a text's space-joined words."""

    label: str
    evidence: str
    confidence: float
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    """A rule match with zero-based word offsets; ``end`` is exclusive."""

    label: str
    evidence: str
    confidence: float
    start: int
    end: int
    suppressed: bool = False


def with_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``license_score`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters. ``detections`` lists every
    :class:`Detection` by position, including suppressed ones. ``licenses`` holds the sorted labels
    of the unsuppressed detections, and the score is their highest confidence. Null or empty text
    has no detections and scores 0. The row count is unchanged.
    """
    scan_udf = make_row_udf(scan_text, f"n_words long, detections array<{_DETECTION}>")
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return with_struct_fields(
        docs, scan_udf(sanitize_text(text).cast("binary"))
    ).withColumns(
        {
            "licenses": get_distinct_labels(unsuppressed),
            "license_score": F.coalesce(
                F.array_max(unsuppressed["confidence"]), F.lit(0.0)
            ),
        }
    )


def get_distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return F.sort_array(F.array_distinct(detections["label"]))


def scan_text(text: bytes) -> tuple[int, list[Detection]]:
    """Return the word count and licence detections for a UTF-8 encoded text."""
    words = text.translate(_WORD_BYTES).split()
    keyword_index = _rules_by_keyword()
    rule_ids = {
        rule_id
        for keyword in keyword_index.keys() & words
        for rule_id in keyword_index[keyword]
    }
    padded_text = b" ".join([b"", *words, b""]) if rule_ids else b""
    detections = [
        hit
        for rule_id in sorted(rule_ids)
        for hit in _find_matches(rules()[rule_id], padded_text)
    ]
    return len(words), sorted(
        _resolve_overlaps(detections), key=lambda hit: (hit.start, hit.end)
    )


@cache
def rules() -> list[Rule]:
    """Compile all rules and return them in priority order."""
    compiled_rules = []
    for evidence, (signatures, confidence) in _EVIDENCE.items():
        for line in signatures.strip().splitlines():
            label, signature = line.split(maxsplit=1)
            keywords = frozenset(
                word.lower().encode() for word in _KEYWORD.findall(signature)
            )
            pattern = signature.lower()
            if evidence != "phrase":
                for shorthand, expansion in _SHORTHANDS.items():
                    pattern = re.sub(shorthand, expansion, pattern)
            whole_word_regex = re.compile(f" (?:{pattern})(?= )".encode())
            compiled_rules.append(
                Rule(label, evidence, confidence, keywords, whole_word_regex)
            )
    return compiled_rules


@cache
def _rules_by_keyword() -> dict[bytes, list[int]]:
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules()):
        for keyword in rule.keywords:
            keyword_index[keyword].append(rule_id)
    return dict(keyword_index)


def _find_matches(rule: Rule, padded_text: bytes) -> Iterator[Detection]:
    """Yield a rule's detections. The text must have a space before each word and at the end."""
    byte_offset = word_offset = 0
    for match in rule.pattern.finditer(padded_text):
        word_offset += padded_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield Detection(*rule[:3], word_offset, word_offset + match[0].count(b" "))


def _resolve_overlaps(detections: list[Detection]) -> Iterator[Detection]:
    """Flag suppressed detections, giving priority by confidence, then length, then rule order."""
    accepted_by_position: dict[int, list[Detection]] = defaultdict(list)
    for hit in sorted(
        detections, key=lambda hit: (-hit.confidence, hit.start - hit.end)
    ):
        positions = range(hit.start, hit.end)
        suppressed = any(
            other.confidence > hit.confidence
            or (other.start <= hit.start and hit.end <= other.end)
            for position in positions
            for other in accepted_by_position.get(position, ())
        )
        if not suppressed:
            for position in positions:
                accepted_by_position[position].append(hit)
        yield hit._replace(suppressed=suppressed)
