"""Identify the slots of a host's wrapper that contain the article.

Static text belongs to the template, repeated groups that start with a short field are comments or
teasers, and link lists are menus. Everything else is prose. The article is the part of the wrapper
with most of the prose across all of the host's pages, so it is detected even on pages where it is
shorter than the surrounding content.
"""

from collections.abc import Iterator

from airtally.llm.html_tokens import CONTAINERS, is_furniture, get_names, get_tag
from airtally.llm.templates import MIN_TEMPLATE_PAGES, Template
from airtally.llm.terms import TEXT, Term
from airtally.llm.wrappers import match

# Score multiplier for prose under a headline.
_HEADLINE_WEIGHT = 4

# Ratio by which a container must outscore each sibling, and the weight for same-token siblings.
_MIN_LEAD_RATIO = 1.5
_TWIN_WEIGHT = 2


def extract_article_blocks(page: Term, host_template: Template | None) -> list[str]:
    """Return the text blocks of a page's article in document order."""
    return _MatchedPage(page, host_template).article()


def _find_outermost_elements(parent: Term, *tags: str) -> Iterator[Term]:
    """Yield the outermost descendants with any of the given tags, skipping boilerplate."""
    for term in parent.children:
        if not is_furniture(term.token):
            yield from (
                [term]
                if get_tag(term) in tags
                else _find_outermost_elements(term, *tags)
            )


class _MatchedPage:
    """A page aligned with its host's wrapper. Unmatched terms are scored from the page alone."""

    def __init__(self, page: Term, host_template: Template | None) -> None:
        self._page = page
        self._host = host_template
        self._own = None
        self._matched = match(host_template.wrapper, page) if host_template else {}

    def article(self) -> list[str]:
        main = max(
            _find_outermost_elements(self._page, "main"),
            key=self._merit,
            default=self._page,
        )
        if articles := [
            term
            for term in _find_outermost_elements(main, "article")
            if not self._is_record(term)
        ]:
            return self._texts(max(articles, key=self._merit), records=True)
        lead, body = self._descend(main)
        texts = self._texts(body, records=False) or self._texts(body, records=True)
        return [text for term in lead for text in self._select(term)] + texts

    def _place(self, term: Term) -> tuple[Template, Term]:
        if term in self._matched:
            return self._host, self._matched[term]
        self._own = self._own or Template(self._page)
        return self._own, term

    def _is_record(self, term: Term) -> bool:
        template, slot = self._place(term)
        return slot in template.records

    def _merit(self, term: Term) -> float:
        """Score a term by its slot's expected prose. A bare title bar gets no headline boost."""
        template, slot = self._place(term)
        prose_size = template.prose[slot]
        headline_size = template.headline_size[slot]
        weight = _HEADLINE_WEIGHT if 0 < 3 * headline_size < prose_size else 1
        page_frequency = min(slot.seen / template.wrapper.seen, 1)
        return prose_size * weight / page_frequency if term.chars else 0

    def _descend(self, body: Term) -> tuple[list[Term], Term]:
        """Return the headline and lead terms, and the innermost container of the body text."""
        lead: list[Term] = []
        while candidates := [term for term in body.children if self._merit(term)]:
            best = max(candidates, key=self._merit)
            index = candidates.index(best)
            new_lead = self._lead(candidates[:index], begun=bool(lead))
            in_body = (lead or new_lead) and any(
                term.token == "p" for term in candidates[index:]
            )
            if in_body or not self._stands_alone(best, candidates):
                break
            lead, body = lead + new_lead, best
        return lead, body

    def _stands_alone(self, best: Term, candidates: list[Term]) -> bool:
        """Return whether ``best`` is the body container rather than just its longest section."""
        template, slot = self._place(best)
        if get_tag(best) not in CONTAINERS or slot.repeated:
            return False
        siblings = [term for term in candidates if term is not best]
        # It takes several pages to confirm that unnamed same-token siblings are distinct regions.
        page_count = min(slot.seen, template.wrapper.seen)
        requires_unique_token = get_names(best) or page_count < MIN_TEMPLATE_PAGES
        if requires_unique_token and any(term.token == best.token for term in siblings):
            return False
        non_container_scores = {
            self._place(t)[1]: self._merit(t)
            for t in siblings
            if get_tag(t) not in CONTAINERS
        }
        scores = [
            self._merit(t) * (_TWIN_WEIGHT if t.token == best.token else 1)
            for t in siblings
        ]
        return self._merit(best) > _MIN_LEAD_RATIO * max(
            [sum(non_container_scores.values()), *scores]
        )

    def _lead(self, preceding_terms: list[Term], begun: bool) -> list[Term]:
        lead: list[Term] = []
        for term in preceding_terms:
            if get_tag(term) in CONTAINERS:
                lead += _find_outermost_elements(term, "h1")
            elif begun or lead or get_tag(term) in ("h1", "h2"):
                lead.append(term)
        return lead

    def _texts(self, region: Term, records: bool) -> list[str]:
        # A mostly static region means the pages are duplicates of one article, so keep fixed text.
        template, slot = self._place(region)
        fixed = template.fixed_size[slot] > template.prose[slot]
        return [
            text
            for term in region.children
            for text in self._select(term, fixed, records)
        ]

    def _select(
        self, term: Term, fixed: bool = False, records: bool = False
    ) -> Iterator[str]:
        """Yield the text under a term, including fixed text and records only when requested."""
        template, slot = self._place(term)
        if term.token == TEXT:
            if fixed or slot not in template.fixed or slot.digest != term.digest:
                yield term.text
            return
        children = term.children
        if slot in template.furniture:
            is_article_header = records and "header" in (
                get_tag(term),
                *get_names(term),
            )
            children = (
                _find_outermost_elements(term, "h1", "h2") if is_article_header else []
            )
        elif slot in template.records and (not records or get_tag(term) == "article"):
            children = []
        for child in children:
            yield from self._select(child, fixed, records)
