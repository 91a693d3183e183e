"""Wrapper induction with union-free regular expressions over page tokens (Crescenzi et al., 2001).

A page is an expression that matches only itself. Aligning two expressions resolves each mismatch:
differing texts become a data slot, differing repeat counts of a term or term sequence become a
repeated group, and a term missing on one side becomes an optional group. The result is a wrapper
that matches both.
"""

from __future__ import annotations

import json
import zlib
from difflib import SequenceMatcher
from functools import reduce
from itertools import chain, groupby
from operator import attrgetter

from airtally.llm.templates import Template
from airtally.llm.terms import PrunedStats, Term

_MAX_TANDEM_REPEAT_LENGTH = 4
_get_token = attrgetter("token")


def generalise(wrapper: Term, other: Term) -> Term:
    """Merge ``other`` into ``wrapper`` in place so it matches both. Do not reuse ``other``."""
    wrapper.seen += other.seen
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if wrapper.digest != other.digest:
        wrapper.digest = None
    if other.forgotten:
        wrapper.forgotten = other.forgotten.joined(wrapper.forgotten)
    children = []
    for wrapper_run, other_run in _align(wrapper.children, other.children):
        terms = wrapper_run + other_run
        if wrapper_run and other_run:
            children.append(reduce(generalise, terms))
            children[-1].repeated |= len(terms) > 2
        else:
            for term in terms:
                term.optional = True
            children += terms
    wrapper.children = children
    return wrapper


def match(wrapper: Term, page: Term) -> dict[Term, Term]:
    """Map each page term to its matching wrapper term, omitting unmatched terms."""
    matches, stack = {}, [(wrapper, page)]
    while stack:
        wrapper_term, page_term = stack.pop()
        matches[page_term] = wrapper_term
        for wrapper_run, page_run in _align(wrapper_term.children, page_term.children):
            if wrapper_run:
                most_frequent = max(wrapper_run, key=attrgetter("seen"))
                if wrapper_term.forgotten and most_frequent.optional:
                    # A term that was pruned and re-added by other pages may not include this page.
                    page_run = [
                        child
                        for child in page_run
                        if _can_include(most_frequent, child)
                    ]
                stack += [(most_frequent, child) for child in page_run]
    return matches


def prune(wrapper: Term, max_terms: int, common_share: float = 1.0) -> Term:
    """Prune in place to the ``max_terms`` most frequent terms, rolling the rest up into parents.

    Terms that matched on at least ``common_share`` of the pages are retained even beyond the limit.
    Terms with equal counts are pruned together, so a section unique to one page is either fully
    retained or fully pruned. The weights of retained terms are unchanged.
    """
    counts = _capped_match_counts(wrapper)
    if len(counts) <= max_terms:
        return wrapper
    cutoff_count = sorted(counts.values(), reverse=True)[max_terms]
    min_count = min(cutoff_count + 1, common_share * wrapper.seen)
    retained = {term for term, count in counts.items() if count >= min_count}
    if len(retained) < len(counts):
        template = Template(wrapper)
        for term in filter(retained.__contains__, counts):
            if pruned := [child for child in term.children if child not in retained]:
                term.forgotten = template.summary(term, pruned).joined(term.forgotten)
                term.children = [child for child in term.children if child in retained]
    return wrapper


def to_bytes(wrapper: Term) -> bytes:
    """Serialize a wrapper for shuffling and storage. The output contains no page text."""

    def encode_term(term: Term) -> list:
        fields = (
            term.digest,
            term.chars,
            term.link_chars,
            term.seen,
            term.optional,
            term.repeated,
        )
        return [
            term.token,
            [encode_term(child) for child in term.children],
            term.forgotten,
            *fields,
        ]

    return zlib.compress(json.dumps(encode_term(wrapper)).encode())


def from_bytes(data: bytes) -> Term:
    """Deserialize a wrapper produced by :func:`to_bytes`."""

    def decode_term(
        token: str, children: list, raw_stats: list | None, *fields: int
    ) -> Term:
        pruned_stats = PrunedStats(*raw_stats) if raw_stats else None
        return Term(
            token,
            [decode_term(*child) for child in children],
            *fields,
            forgotten=pruned_stats,
        )

    return decode_term(*json.loads(zlib.decompress(data)))


def _can_include(wrapper_term: Term, page_term: Term) -> bool:
    """Check whether a wrapper term's character counts are large enough to include a page term's."""
    return (
        wrapper_term.chars - page_term.chars
        >= wrapper_term.link_chars - page_term.link_chars
        >= 0
    )


def _capped_match_counts(wrapper: Term) -> dict[Term, int]:
    """Return each term's match count, capped at its parent's. Parents precede their children."""
    counts = {wrapper: wrapper.seen}
    for term in wrapper.walk():
        for child in term.children:
            members = child.children if child.is_group else []
            counts[child] = min(
                counts[term], max(node.seen for node in [child, *members])
            )
    return counts


Run = list[Term]


def _align(left: list[Term], right: list[Term]) -> list[tuple[Run, Run]]:
    """Align the same-token runs of two sequences, pairing unmatched runs with an empty run."""
    if list(map(_get_token, left)) == list(map(_get_token, right)):
        return _pair_terms(left, right)
    left_runs, right_runs = _runs(left), _runs(right)
    if _run_tokens(left_runs) == _run_tokens(right_runs):
        return list(chain.from_iterable(map(_align_runs, left_runs, right_runs)))

    known_repeats = {
        tuple(term.token[1:-1].split()) for term in left + right if term.is_group
    }
    left_runs, right_runs = _group_tandem_repeats(
        left_runs, known_repeats
    ), _group_tandem_repeats(right_runs, known_repeats)
    new_repeats = _find_tandem_repeats(left_runs) | _find_tandem_repeats(right_runs)
    left_runs, right_runs = _group_tandem_repeats(
        left_runs, new_repeats
    ), _group_tandem_repeats(right_runs, new_repeats)
    pairs = []
    matcher = SequenceMatcher(None, _run_tokens(left_runs), _run_tokens(right_runs))
    for tag, i1, i2, j1, j2 in matcher.get_opcodes():
        if tag == "equal":
            pairs += chain.from_iterable(
                map(_align_runs, left_runs[i1:i2], right_runs[j1:j2])
            )
        else:
            pairs += [(run, []) for run in left_runs[i1:i2]] + [
                ([], run) for run in right_runs[j1:j2]
            ]
    return pairs


def _align_runs(left: Run, right: Run) -> list[tuple[Run, Run]]:
    """Align two runs. If lengths differ, all but their common prefix and suffix is a repetition."""
    if len(left) == len(right):
        return _pair_terms(left, right)
    prefix_len = _count_matching_texts(left, right)
    suffix_len = _count_matching_texts(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left_end = len(left) - suffix_len
    right_end = len(right) - suffix_len
    return [
        *_pair_terms(left[:prefix_len], right[:prefix_len]),
        (left[prefix_len:left_end], right[prefix_len:right_end]),
        *_pair_terms(left[left_end:], right[right_end:]),
    ]


def _pair_terms(left: Run, right: Run) -> list[tuple[Run, Run]]:
    return [([left_term], [right_term]) for left_term, right_term in zip(left, right)]


def _count_matching_texts(left: Run, right: Run) -> int:
    for count, (left_term, right_term) in enumerate(zip(left, right)):
        if left_term.digest is None or left_term.digest != right_term.digest:
            return count
    return min(len(left), len(right))


def _runs(terms: list[Term]) -> list[Run]:
    return [list(run) for _, run in groupby(terms, _get_token)]


def _run_tokens(runs: list[Run]) -> tuple[str, ...]:
    return tuple(run[0].token for run in runs)


def _find_tandem_repeats(runs: list[Run]) -> set[tuple[str, ...]]:
    """Find the shortest token sequences that occur twice in a row, scanning left to right."""
    tokens = _run_tokens(runs)
    patterns = set()
    pos = 0
    while pos < len(tokens):
        for length in range(2, _MAX_TANDEM_REPEAT_LENGTH + 1):
            pattern = tokens[pos : pos + length]
            contains_group = any(token.startswith("(") for token in pattern)
            if (
                pattern == tokens[pos + length : pos + 2 * length]
                and not contains_group
            ):
                patterns.add(pattern)
                while tokens[pos : pos + length] == pattern:
                    pos += length
                break
        else:
            pos += 1
    return patterns


def _group_tandem_repeats(runs: list[Run], patterns: set[tuple[str, ...]]) -> list[Run]:
    """Wrap each occurrence of a pattern in a group term and return the resulting runs."""
    tokens, terms, pos = _run_tokens(runs), [], 0
    while pos < len(runs):
        match_lengths = (
            n
            for n in range(2, _MAX_TANDEM_REPEAT_LENGTH + 1)
            if tokens[pos : pos + n] in patterns
        )
        length = next(match_lengths, 1)
        members = list(chain.from_iterable(runs[pos : pos + length]))
        if length > 1:
            group = Term.around(f"({' '.join(tokens[pos : pos + length])})", members)
            group.seen = min(member.seen for member in members)
            members = [group]
        terms += members
        pos += length
    return _runs(terms)
