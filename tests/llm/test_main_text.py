"""Tests for wrapper induction and main-text extraction on synthetic websites."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.html_tokens import parse_page
from airtally.llm.main_text import extract_main_text, infer_wrappers, with_main_text
from airtally.llm.queries import read_corpus_table, page_main_texts
from airtally.llm.wrappers import from_bytes, generalise, prune, to_bytes
from tests.llm.support import create_pages_df, prose, add_conflicting_columns
from tests.support import to_sorted_rows

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))

# Each layout takes a headline, paragraphs, page-specific noise text, and comments.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><ul>{menu}</ul></nav><main><article>
        <header><h1>{title}</h1><span>By {noise}</span></header>{body}<div class=ad-2>{noise}</div>
        <form><p>{noise}</p></form><section id="comments">{comments}</section></article></main>
        <aside><article><p>{noise}</p></article></aside><footer>{noise}</footer>""",
    "named": """<div class="page has-sidebar"><div id="cookieNotice">{noise}</div><div class="post">
        <h1>{title}</h1><div class="entry">{body}</div><div class="share">{noise}</div></div>
        <div class="comment-list">{comments}</div><div class="sidebar"><p>{noise}</div></div>""",
    "obscure": """<div class="x1"><ul>{menu}</ul></div><div class="q">{noise}</div><div class="k">
        <h2>{title}</h2>{body}<p>Please tell your friends about us.</p>{comments}</div>
        <div class="z"><p>{terms}</p></div>""",
    "misleading": """<div class="c1"><h1>Site</h1></div><div class="with sidebar"><div class="c2">
        {noise}</div><div class="c3"><h1>{title}</h1><div class="c4">{body}</div></div>
        <div class="c5">{comments}</div></div>""",
    "nameless": """<div><a href="/">Home</a> | <a href="/x">{noise}</a></div><div>{noise}</div>
        <div><h1>{title}</h1>{body}</div><div><h3>Readers say</h3>{comments}</div>
        <div>{terms}</div>""",
    "table": """<form><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{noise}
        <tr><td>{terms}</table></form>""",
}


def build_site_page(layout, n):
    """Return a page's HTML and its expected article text."""
    blocks = [prose(n, 5), *(prose(100 * n + k, 40) for k in range(1 + n % 4))]
    comment = '<div class="u"><div class="w">{}</div><p>{}</p></div>'
    page = LAYOUTS[layout].format(
        menu=MENU,
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        noise=prose(-n - 5000, 8),
        comments="".join(
            comment.format(prose(k, 2), prose(n + 900 + k, 70)) for k in range(n % 5)
        ),
        terms=prose(7777, 300),
    )
    return page, " ".join(blocks)


def induce_wrapper(*sources):
    return reduce(generalise, map(parse_page, sources))


@pytest.mark.parametrize(
    "sources, expression",
    [
        (["<h1>Shop</h1><p>a", "<h1>Shop</h1><p>b"], "<h1>FIXED</><p>SLOT</>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>FIXED</>)?<p>SLOT</>"),
        (["<p>a<p>b", "<p>c<p>d"], "<p>SLOT</><p>SLOT</>"),
        (["<p>a<p>end", "<p>b<p>c<p>end", "<p>end"], "(<p>SLOT</>)*<p>FIXED</>"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dd>g"], "(<dt>SLOT</>(<dd>SLOT</>)+)+"),
    ],
)
def test_mismatches_become_slots_and_optional_or_repeated_groups(sources, expression):
    for ordered in (sources, sources[::-1]):
        assert (
            str(from_bytes(to_bytes(induce_wrapper(*ordered))))
            == f"<#page>{expression}</>"
        )


def test_each_site_is_extracted_with_its_own_wrapper(spark):
    cases = [(layout, n) for layout in LAYOUTS for n in range(1, 13)]
    rows = [
        (n, f"https://{layout}.test/{n}", *build_site_page(layout, n))
        for layout, n in cases
    ]
    extracted = with_main_text(create_pages_df(spark, rows).repartition(3)).select(
        "url", "text"
    )
    assert dict(extracted.collect()) == {url: article for _, url, _, article in rows}


def test_wrapper_is_required_to_separate_long_boilerplate_from_short_article():
    page, article = build_site_page("obscure", 20)
    wrapper = induce_wrapper(*(build_site_page("obscure", n)[0] for n in range(1, 6)))
    assert (
        extract_main_text(page) != article == extract_main_text(page, to_bytes(wrapper))
    )


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_semantic_markup_is_extracted_without_wrapper(layout):
    for page, article in (build_site_page(layout, n) for n in range(1, 6)):
        assert extract_main_text(page) == article


@pytest.mark.parametrize(
    "source, text",
    [
        ("plain  text", "plain text"),
        (
            "<p>a<b>b</b>c<br>d&nbsp;&lt;e&gt;\n&#x1F642;&amp;amp;<p>1 < 2",
            "abc d <e> 🙂&amp; 1 < 2",
        ),
        (
            '<title>t</title><script>"</p>"</script><P TITLE="a>b">x<!-- <p>y --></P><style>z',
            "x",
        ),
        (
            "<article>a<ul><li>b<li><a href=x>c</a></ul><table><td>d<td>e</table>f",
            "a b c d e f",
        ),
        ('<article><p>a <span class="ad">b<span>c</span>d</span> e<p hidden>f', "a e"),
        (
            "<article><p>long enough</p><ul><li><a href=x>More</a></ul></article>",
            "long enough",
        ),
        ('<div class="sidebar-left"><article><h1>a</h1><p>b</article></div>', "a b"),
        (
            "<main><section><h2>a</h2><p>bbbbbbbb</section><section><p>c</section>",
            "a bbbbbbbb c",
        ),
        (
            "<div><h1>a</h1><div class=quote>bbbbbbbbbbbb</div><p>c</div>",
            "a bbbbbbbbbbbb c",
        ),
        (
            '<nav>a</nav><div class="ad">b</div><article></article><footer>c</footer>',
            "",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(f"<p>&#{'9' * 5000};", "�", id="endless reference"),
    ],
)
def test_extracts_single_page_with_and_without_wrapper(source, text):
    assert extract_main_text(source) == text
    assert extract_main_text(source, to_bytes(induce_wrapper(source))) == text


def test_article_shared_by_all_pages_is_not_treated_as_boilerplate():
    sources = [
        f"<p>{prose(n, 9)}</p><article><p>{prose(0)}</p></article>" for n in range(1, 9)
    ]
    assert extract_main_text(sources[0], to_bytes(induce_wrapper(*sources))) == prose(0)


def test_pruned_wrapper_preserves_full_text_of_long_page():
    blocks = [prose(n, 3) for n in range(5000)]
    tags = ["p", "h2", "p", "blockquote", "pre", "p", "h3"]
    page = "".join(
        f"<{tags[n * n % 7]}>{b}</{tags[n * n % 7]}>" for n, b in enumerate(blocks)
    )
    wrapper = prune(induce_wrapper(page, "<p>short"), 10)
    assert len(list(wrapper.walk())) <= 10
    assert extract_main_text(page, to_bytes(wrapper)) == " ".join(blocks)


def make_alphabetic_name(n):
    """Encode ``n`` as letters, since digits in element ids are ignored."""
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(n))


def story_page(n, frame="{}", words=40):
    """Return a page whose article has a page-specific element id, and the article's text."""
    blocks = [prose(n, 3), prose(n + 10_000, words), prose(n + 20_000, words)]
    article_html = "<div id={}><h1>{}</h1><p>{}<p>{}</div>".format(
        make_alphabetic_name(n), *blocks
    )
    return (
        f"<div class=q>{prose(-n - 1, 20)}</div>{frame.format(article_html)}",
        " ".join(blocks),
    )


def extract_texts_with_wrapper(wrapper, sources):
    wrapper_bytes = to_bytes(wrapper)
    return [extract_main_text(source, wrapper_bytes) for source in sources]


def test_extracts_all_articles_from_large_host_with_unique_element_ids(spark):
    sources, articles = map(list, zip(*map(story_page, range(2000))))
    rows = [(n, f"https://large.test/{n}", source) for n, source in enumerate(sources)]
    extracted = with_main_text(create_pages_df(spark, rows).repartition(4)).select(
        "page_id", "text"
    )
    assert dict(extracted.collect()) == dict(enumerate(articles))
    unpruned = reduce(generalise, (induce_wrapper(*sources[n::40]) for n in range(40)))
    assert extract_texts_with_wrapper(unpruned, sources) == articles


@pytest.mark.parametrize(
    "frame",
    ["<div class=k>{}</div>", f"<div class=k><ul>{MENU * 40}</ul>{{}}</div>"],
    ids=["alone", "beside many links"],
)
def test_pruned_articles_still_help_locate_short_article(frame):
    sources = [story_page(n, frame, words=40 if n else 2)[0] for n in range(60)]
    partial_wrappers = [prune(induce_wrapper(*sources[n::2]), 20) for n in range(2)]
    merged = reduce(
        generalise, (from_bytes(to_bytes(wrapper)) for wrapper in partial_wrappers)
    )
    texts = extract_texts_with_wrapper(prune(merged, 20), sources)
    assert texts == extract_texts_with_wrapper(induce_wrapper(*sources), sources)
    assert story_page(0, words=2)[1] in texts[0]


def test_pruned_comments_are_not_counted_as_main_text():
    frame = '{{}}<div class=z><div class="comments {}"><p>{}</div></div>'
    cases = [
        story_page(n, frame.format(make_alphabetic_name(n), prose(n, 900)))
        for n in range(40)
    ]
    sources, articles = map(list, zip(*cases))
    assert (
        extract_texts_with_wrapper(prune(induce_wrapper(*sources), 20), sources)
        == articles
    )


def test_empty_element_from_another_page_does_not_mask_pruned_article():
    sources, articles = map(list, zip(*map(story_page, range(40))))
    empty_page = parse_page(
        f"<div class=q>Soon</div><div id={make_alphabetic_name(0)}></div>"
    )
    assert (
        extract_texts_with_wrapper(
            generalise(prune(induce_wrapper(*sources), 20), empty_page), sources
        )
        == articles
    )


def test_template_with_thousands_of_terms_is_not_pruned(spark):
    cases = {n: build_site_page("obscure", n) for n in range(1, 13)}
    menu = f"<nav>{MENU * 400}</nav>"
    rows = [
        (n, f"https://wide.test/{n}", menu + page) for n, (page, _) in cases.items()
    ]
    extracted = with_main_text(create_pages_df(spark, rows).repartition(3)).select(
        "page_id", "text"
    )
    assert dict(extracted.collect()) == {
        n: article for n, (_, article) in cases.items()
    }


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h1> </h1> <main> <article> </article> < > = ' <!-- a &".split()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_aligning_malformed_html_preserves_character_count(sources):
    wrapper = induce_wrapper(*sources)
    slots = [term for term in wrapper.walk() if not term.children]
    assert sum(slot.chars for slot in slots) == sum(
        parse_page(s).chars for s in sources
    )
    for source in sources:
        text = extract_main_text(source, to_bytes(wrapper))
        assert text == " ".join(text.split())


def test_each_edge_case_row_produces_one_output_row(spark):
    rows = [
        (None, None, "<p>a"),
        (1, "::", "b"),
        (2, "http://h/", None),
        *[(3, "//h", "<p>c")] * 2,
    ]
    extracted = with_main_text(
        add_conflicting_columns(create_pages_df(spark, rows))
    ).select("page_id", "text", "host")
    expected = [(1, "b"), (2, ""), (3, "c"), (3, "c"), (None, "a")]
    assert to_sorted_rows(extracted) == [(*row, "mine") for row in expected]


def test_wrapper_is_induced_from_every_page_of_its_host(spark):
    rows = [
        (n, f"http://Host.test:80/{n}", build_site_page("named", n)[0])
        for n in range(1, 41)
    ]
    ((host, wrapper),) = infer_wrappers(
        create_pages_df(spark, rows).repartition(7)
    ).rows.collect()
    assert (host, from_bytes(wrapper).seen) == ("host.test", 40)


def test_page_main_texts_extracts_article_element_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, source in to_sorted_rows(
        read_corpus_table(spark, sample_dir, "pages")
    ):
        article = re.search("(?s)<article>(.*)</article>", source)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_rows(page_main_texts(spark, sample_dir)) == expected
