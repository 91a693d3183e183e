"""Lenient HTML parsing into a token tree of block elements and text blocks.

An element's token consists of its tag and the words in its class, id and role attributes, as in
``div.side.bar``. Inline markup is flattened into the surrounding text.
"""

import re
import zlib
from functools import lru_cache
from html import unescape

from airtally.llm.terms import TEXT, Term

CONTAINERS = frozenset("div section article main center table tbody tr td form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role words that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select label noscript template iframe object"
    " svg canvas audio video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar"
    " header masthead banner footer contentinfo copyright sidebar aside complementary widget"
    " related recommended teaser share sharing social newsletter subscribe signup login search"
    " cookie cookies consent gdpr notice alert disclaimer popup modal dialog hidden"
    " ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored"
    " comment comments reply replies respond discussion".split()
)
_NON_ARTICLE_WORDS = frozenset(
    "comment comments related recommended teaser hidden".split()
)
_SITE_NAME_CONTAINER_WORDS = frozenset(
    "header masthead banner topbar nav navbar navigation footer".split()
)

_BLOCK_TAGS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "nav menu header footer aside dialog p pre blockquote address figure".split()
    )
    | frozenset("figcaption details summary fieldset hgroup ul ol li dl dt dd".split())
    | frozenset("caption thead tfoot th".split())
)
_MARKABLE_INLINE = frozenset("span small ins".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MAX_DEPTH = 100
_MAX_NAMES = 6

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*+>|\Z)
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_NAME = re.compile(
    r"(?i)(?<![\w-])(?:has|with|no|is|not|category|tag|overflow)[-_]\S*"
)
_SERIAL_NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9]++(?![A-Za-z])|[0-9]{3,}+")
_NAME_WORD = re.compile(r"[A-Z]{2,}+|[A-Z]?[a-z0-9]++")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def get_tag(term: Term) -> str:
    """Return the HTML tag of an element's term."""
    return _split_token(term.token)[0]


def get_names(term: Term) -> tuple[str, ...]:
    """Return the words from an element's class, id and role attributes."""
    return _split_token(term.token)[1:]


@lru_cache(maxsize=4096)
def is_furniture(token: str) -> bool:
    """Return whether a token marks its element as boilerplate, such as a menu, ad or comment."""
    tag, *names = _split_token(token)
    return tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(names)


def parse_page(html: str) -> Term:
    """Parse a page into a token tree, skipping scripts, styles, comments and the title.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Elements beyond the depth limit still end blocks, and their text goes to the enclosing element.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for i in range(1, len(parts), 5):
        _, closing_slash, tag, attributes, text = parts[i : i + 5]
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    """Builds a token tree, tracking the stack of open elements and the current text block."""

    def __init__(self) -> None:
        self.tags, self.tokens, self.children = ["#page"], ["#page"], [[]]
        self.pieces: list[str] = []
        self.link_depth = self.link_chars = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
        self.pieces.append(text)
        if self.link_depth:
            self.link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link_depth = len(self.tags) if "href" in attributes.lower() else 0
        elif tag in _VOID_TAGS:
            self.pieces.append(" " if tag in ("br", "hr") else "")
        elif tag in _BLOCK_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while self.tags[-1] in tags_to_close or self.tags[-1] == "p":
                self._pop()
            self._push(tag, _build_token(tag, attributes))
        elif attributes.endswith("/"):
            return
        elif tag in _BOILERPLATE_TAGS or tag == self.tags[-1]:
            self._push(tag, tag)
        elif tag in _MARKABLE_INLINE or "-" in tag:
            token = _build_token(tag, attributes)
            if is_furniture(token) and "pre" not in self.tags:
                self._push(tag, token)

    def close(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif tag in self.tags:
            while self._pop() != tag:
                continue
        elif tag in _BLOCK_TAGS or tag == "br":
            self._end_block()

    def finish(self) -> Term:
        while len(self.tags) > 1:
            self._pop()
        self._end_block()
        return Term.around(self.tokens[0], self.children[0])

    def _push(self, tag: str, token: str) -> None:
        self._end_block()
        if len(self.tags) >= _MAX_DEPTH + is_furniture(token):
            return
        if tag in ("main", "h1"):
            self._clear_frames(
                may_be_site_name=tag == "h1" and "article" not in self.tags
            )
        self.tags.append(tag)
        self.tokens.append(token)
        self.children.append([])

    def _clear_frames(self, may_be_site_name: bool) -> None:
        """Clear boilerplate markers from layout containers around the main content or headline."""
        preserved_markers = _NON_ARTICLE_WORDS | (
            _SITE_NAME_CONTAINER_WORDS if may_be_site_name else set()
        )
        for depth, token in enumerate(self.tokens):
            tag, *names = _split_token(token)
            if (
                tag in CONTAINERS
                and is_furniture(token)
                and preserved_markers.isdisjoint(names)
            ):
                self.tokens[depth] = "div" if tag == "form" else tag
            if tag == "article":
                return

    def _pop(self) -> str:
        self._end_block()
        if self.link_depth == len(self.tags):
            self.link_depth = 0
        tag = self.tags.pop()
        token = self.tokens.pop()
        children = self.children.pop()
        if token in ("div", "td") and children:
            # Distinguish unnamed containers by their first child.
            first_child = children[0]
            token += (
                ">a"
                if first_child.link_chars * 2 > first_child.chars
                else f">{get_tag(first_child)}"
            )
        self.children[-1].append(Term.around(token, children))
        return tag

    def _end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            digest = zlib.crc32(text.encode())
            link_chars = min(self.link_chars, len(text))
            self.children[-1].append(
                Term(TEXT, [], digest, len(text), link_chars, text=text)
            )
        self.pieces, self.link_chars = [], 0


def _build_token(tag: str, attributes: str) -> str:
    """Build a token from a tag and its names, dropping page-specific numbers and state classes."""
    if not attributes:
        return tag
    names = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "role") or name == "id" and tag not in HEADINGS:
            stable_value = _SERIAL_NUMBER.sub("", _STATE_NAME.sub("", value))
            for word in map(str.lower, _NAME_WORD.findall(stable_value)):
                stem = word.rstrip("0123456789")
                names.append(stem if stem in _BOILERPLATE_WORDS else word[:20])
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            names.append("hidden")
    sorted_names = sorted(
        dict.fromkeys(names), key=lambda word: word not in _BOILERPLATE_WORDS
    )
    return ".".join([tag[:20], *sorted_names[:_MAX_NAMES]])


@lru_cache(maxsize=4096)
def _split_token(token: str) -> tuple[str, ...]:
    return tuple(token.partition(">")[0].split("."))
