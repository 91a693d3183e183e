"""Tree nodes (terms) used to represent pages and their wrappers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

TEXT = "#text"


class PrunedStats(NamedTuple):
    """Statistics used to score a term's pruned children. Sizes are characters across all pages."""

    prose: float
    fixed: float
    headline: float
    has_long_text: bool
    has_first_child: bool

    def joined(self, other: PrunedStats | None) -> PrunedStats:
        """Return these statistics merged with ``other``."""
        if other is None:
            return self
        return PrunedStats(
            self.prose + other.prose,
            self.fixed + other.fixed,
            self.headline + other.headline,
            self.has_long_text or other.has_long_text,
            self.has_first_child or other.has_first_child,
        )


@dataclass(slots=True, eq=False)
class Term:
    """An element, text block or group of terms, with totals accumulated over all its matches.

    ``digest`` is a hash of the subtree's text, or None once that text has varied between matches.
    ``forgotten`` holds summary statistics for children removed by pruning.
    """

    token: str
    children: list[Term]
    digest: int | None = 0
    chars: int = 0
    link_chars: int = 0
    seen: int = 1
    optional: bool = False
    repeated: bool = False
    forgotten: PrunedStats | None = None
    text: str = ""

    @classmethod
    def around(cls, token: str, children: list[Term]) -> Term:
        """Create a parent term with totals aggregated from its children."""
        term = cls(token, children)
        for child in children:
            term.chars += child.chars
            term.link_chars += child.link_chars
            text_varies = term.digest is None or child.digest is None
            term.digest = None if text_varies else hash((term.digest, child.digest))
        return term

    @property
    def is_group(self) -> bool:
        """Whether this is a synthetic node for a sequence of terms, rather than a page node."""
        return self.token.startswith("(")

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in breadth-first order."""
        level = [self]
        while level:
            yield from level
            level = [child for term in level for child in term.children]

    def __str__(self) -> str:
        """Format as an expression like ``<ul>(<li>SLOT</>)+</>``. FIXED marks constant text."""
        inner = "".join(map(str, self.children))
        if self.token == TEXT:
            inner = "SLOT" if self.digest is None else "FIXED"
        elif not self.is_group:
            inner = f"<{self.token.partition('>')[0]}>{inner}</>"
        quantifier = " ?+*"[self.optional + 2 * self.repeated].strip()
        return f"({inner}){quantifier}" if quantifier else inner
