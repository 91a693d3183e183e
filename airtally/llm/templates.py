"""Score a wrapper's terms for prose and classify them as fixed text, records or boilerplate."""

from airtally.llm.html_tokens import is_furniture, get_names, get_tag
from airtally.llm.terms import TEXT, PrunedStats, Term

# Text counts as fixed once it is identical on at least this number and share of a host's pages.
MIN_TEMPLATE_PAGES = 3
_MIN_TEMPLATE_SHARE = 0.25

_MAX_FIELD_CHARS = 40
_MAX_LINK_SHARE = 2 / 3

# Weight of fixed text and records in the prose score.
_INCIDENTAL_WEIGHT = 0.02


class Template:
    """Scores and classifications for each term of a wrapper. Sizes are in characters per page."""

    def __init__(self, wrapper: Term) -> None:
        self.wrapper = wrapper
        self.furniture: set[Term] = set()
        self.fixed: set[Term] = set()
        self.records: set[Term] = set()
        self.prose: dict[Term, float] = {}
        self.fixed_size: dict[Term, float] = {}
        self.headline_size: dict[Term, float] = {}
        self._weigh(wrapper, listed=False)

    def summary(self, term: Term, children: list[Term]) -> PrunedStats:
        """Return the statistics needed to preserve a term's scores after pruning ``children``."""
        totals = (size * self.wrapper.seen for size in self._sizes(children))
        has_first_child = children[0] is term.children[0]
        return PrunedStats(*totals, any(map(_has_long_text, children)), has_first_child)

    def _sizes(self, terms: list[Term]) -> list[float]:
        size_maps = self.prose, self.fixed_size, self.headline_size
        return [sum(sizes[term] for term in terms) for sizes in size_maps]

    def _weigh(self, term: Term, listed: bool) -> None:
        tokens = [None, *(child.token for child in term.children), None]
        for prev_token, child, next_token in zip(tokens, term.children, tokens[2:]):
            # Treat adjacent siblings with the same token as a possible list until enough pages
            # show that their count is constant.
            maybe_list = (
                child.token in (prev_token, next_token)
                and child.seen < MIN_TEMPLATE_PAGES
            )
            self._weigh(
                child, child.repeated or maybe_list or (listed and term.is_group)
            )
        prose, fixed, headline = self._sizes(term.children)
        n_pages = self.wrapper.seen
        if term.forgotten:
            prose += term.forgotten.prose / n_pages
            fixed += term.forgotten.fixed / n_pages
            headline += term.forgotten.headline / n_pages
        if term.token == TEXT:
            prose = max(term.chars - term.link_chars, term.seen) / n_pages
            is_frequent = min(term.seen, n_pages) >= max(
                MIN_TEMPLATE_PAGES, _MIN_TEMPLATE_SHARE * n_pages
            )
            if is_frequent and term.digest is not None:
                self.fixed.add(term)
                prose, fixed = prose * _INCIDENTAL_WEIGHT, prose
        elif is_furniture(term.token) or (not headline and _is_link_list(term)):
            self.furniture.add(term)
            prose = fixed = headline = 0
        elif get_tag(term) == "h1" and not fixed:
            headline = prose
        elif listed and not headline and _is_record(term):
            self.records.add(term)
            prose, fixed = prose * _INCIDENTAL_WEIGHT, 0
        self.prose[term], self.fixed_size[term], self.headline_size[term] = (
            prose,
            fixed,
            headline,
        )


def _is_link_list(term: Term) -> bool:
    """Return whether a term is a list or container with high link density and no long text."""
    return (
        get_tag(term) in ("ul", "ol", "div", "section", "table")
        and term.link_chars > _MAX_LINK_SHARE * term.chars
        and not _has_long_text(term)
    )


def _has_long_text(term: Term) -> bool:
    return any(
        (node.token == TEXT and not _is_short(node))
        or (node.forgotten and node.forgotten.has_long_text)
        for node in term.walk()
    )


def _is_record(term: Term) -> bool:
    """Return whether an element looks like a comment (author first) or a teaser (link first)."""
    tag = get_tag(term)
    n_children = len(term.children) + bool(term.forgotten)
    if n_children < 2 or not (
        tag in ("div", "article") or tag == "li" and get_names(term)
    ):
        return False
    # A pruned child occurred less often than its parent, so it was optional.
    if term.forgotten and term.forgotten.has_first_child:
        return False
    first_child = term.children[0]
    if first_child.optional or first_child.repeated or is_furniture(first_child.token):
        return False
    if get_tag(first_child) in ("h2", "h3") or first_child.token == "p":
        return first_child.link_chars > _MAX_LINK_SHARE * first_child.chars
    return first_child.chars > 0 and _is_short(first_child)


def _is_short(term: Term) -> bool:
    return term.chars - term.link_chars <= _MAX_FIELD_CHARS * term.seen
