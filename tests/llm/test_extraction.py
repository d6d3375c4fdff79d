"""Test wrapper inference and article extraction on pages with known article text."""

import random
from functools import partial, reduce
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import queries, wrappers
from comeback.llm.articles import Slot, extract_article_text
from comeback.llm.extraction import MAX_SLOTS, extract_articles, infer_wrappers
from comeback.llm.markup import parse_page
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import PAGE_SCHEMA, generate_text, with_conflicting_columns

TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style>
        <script>var t="</p><p>code";</script></head><body class="with-sidebar">
        <header><h1>Site</h1></header><nav><ul>{links}</ul></nav><div class="ad">{noise}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside>
        <div class="share-bar">{noise}</div></article>
        <section id="comments"><article><p>{noise}</p></article></section></main>
        <form><p>{noise}</p><input value="a > b"></form><footer>{noise}</footer>""",
    "opaque names": """<div class="x1"><ul>{links}</ul></div><div class="q">We use crumbs.</div>
        <div class="w"><div class="k"><h1>{title}</h1><div class="t">{body}</div>
        <div class="s">Tell your friends about us.</div></div><div class="r">{replies}</div></div>
        <div class="z">All rights reserved by the makers of this made-up site.</div>""",
    "equal names": """<div class="row"><div class="c1"><ul>{links}</ul></div></div>
        <div class="row"><div class="c2"><h1>{title}</h1></div></div>
        <div class="row"><div class="c3">{body}</div><div class="c4">{replies}</div></div>""",
    "no names": """<div><ul>{links}</ul></div><div><h1>{title}</h1>{body}<h4>Your thoughts</h4>
        <div>{replies}</div></div><div>Made by hand.</div>""",
    "table": """<table><tr><td><ul>{links}</ul><td><h2>{title}</h2>{body}
        <td>The same small print stands here on every page of this site.</table>""",
    "wrapped in a form": """<form><div class="page has-sidebar"><div role="navigation">{noise}</div>
        <div><h1>{title}</h1>{body}</div><div class="sidebar">{noise}</div></div></form>""",
}


def generate_line(rng, num_words):
    return " ".join(generate_text(rng, num_words).split())


def make_page(rng, template):
    title = generate_line(rng, 5)
    blocks = [f"{generate_line(rng, 40)} <&> é" for _ in range(rng.randint(1, 6))]
    block_templates = [
        "<p>{}</p>",
        "<p><b>{}<br>",
        "<blockquote>\n {} </blockquote>",
        "<ul><li>{}</ul>",
    ]
    html = template.format(
        title=title,
        body="".join(
            rng.choice(block_templates).format(escape(block)) for block in blocks
        ),
        links="".join(
            f'<li><a href="/">{generate_line(rng, 2)}</a>'
            for _ in range(rng.randint(1, 6))
        ),
        noise=generate_line(rng, 30),
        replies="".join(
            f'<div class="c"><p>{generate_line(rng, 25)}</p></div>'
            for _ in range(rng.randint(0, 5))
        ),
    )
    return html, "\n".join([title, *blocks])


def render_inferred_wrapper(*pages):
    wrapper = parse_page(pages[0])
    for page in pages[1:]:
        wrapper = wrappers.align(wrapper, parse_page(page), lambda left, _: left)
    return wrappers.render(wrapper)


def test_mismatches_become_optional_and_repeated_groups():
    assert render_inferred_wrapper(
        "<h1>a</h1><ul><li>b</ul>", "<h1>c</h1><h2>d</h2><ul><li>e<li>f</ul>"
    ) == ("<h1>#text</>(<h2>#text</>)?<ul>(<li>#text</>)+</>")
    assert render_inferred_wrapper(
        "<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d<dd>e<dt>f<dd>g"
    ) == ("(<dt>#text</>(<dd>#text</>)+)+")


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        (
            "<article></article><div>stray words</div><div class='ad'>buy</div>",
            "stray words",
        ),
        ("<P>in<B>line</B>&nbsp;<a href=x>link</a> &#233;&#x41;", "inline link éA"),
        ("<p>first<!-- <p>no --><BR>next", "first\nnext"),
        (
            "<p>&lt;p&gt; &amp;amp; <svg><text>drawn</text></svg>stays",
            "<p> &amp; stays",
        ),
        ("<p>text<script>never closed", "text"),
        ("<p title='<b>'>a<i hidden>b<i>c</i>d</i>e<button>open", "aeopen"),
        ("&#" + "9" * 5_000, "\N{REPLACEMENT CHARACTER}"),
        (
            "<article><p>a</p><p hidden>b</p><p>a</p><p><a href=x>a</a></p></article>",
            "a\na\na",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<article>" + "<p>a<h2>b</h2><pre>c</pre>" * 20_000,
            "\n".join("abc" * 20_000),
        ),
    ],
    ids=lambda value: value[:12],
)
def test_extraction_falls_back_to_markup_without_wrapper(html, text):
    assert extract_article_text(parse_page(html), ()) == text


def test_strips_leading_and_trailing_boilerplate_paragraphs():
    pages = [
        parse_page(f"<p>Welcome.<p>Story {n}<p>goes on.<p>Subscribe!") for n in range(6)
    ]
    layouts = [
        wrappers.decode(p, map(Slot.of, slots))
        for p, slots in map(wrappers.encode, pages)
    ]
    wrapper = reduce(partial(wrappers.align, combine=Slot.merged), layouts)
    assert extract_article_text(pages[0], wrapper) == "Story 0\ngoes on."
    assert (
        extract_article_text(parse_page("<p>Unseen<p>story<p>Subscribe!"), wrapper)
        == "Unseen\nstory"
    )


TAGS = "p div h1 h2 ul li table tr td section br b".split()
TOKENS = [f"<{end}{tag}>" for tag in TAGS for end in ("", "/")] + ["{}"] * 8
TAG_SOUP_STRATEGY = st.lists(st.sampled_from(TOKENS))


@settings(max_examples=300, database=None, deadline=None)
@given(TAG_SOUP_STRATEGY, TAG_SOUP_STRATEGY)
def test_tag_soup_round_trips_and_aligns_without_losing_text(tokens, other_tokens):
    numbered_html = "".join(
        f" {n} " if token == "{}" else token for n, token in enumerate(tokens)
    )
    page = parse_page(numbered_html)
    pattern, slots = wrappers.encode(page)
    assert wrappers.encode(wrappers.decode(pattern, slots)) == (pattern, slots)
    _, merged_slots = wrappers.encode(
        wrappers.align(page, parse_page("".join(other_tokens)), list.__add__)
    )
    words = [
        word
        for blocks in merged_slots
        for block in blocks
        for word in block.text.split()
    ]
    expected = [n for n, token in enumerate(tokens) if token == "{}"]
    assert sorted(int(word) for word in words if word.isdigit()) == expected


@pytest.fixture(scope="module")
def sites():
    rng = random.Random(5)
    hosts = [*enumerate(TEMPLATES.values())] * 30
    return [
        (page_id, f"https://Site{host}.example/{page_id}", *make_page(rng, template))
        for page_id, (host, template) in enumerate(hosts)
    ]


def test_extracts_exact_article_text_for_all_templates(spark, sites):
    _, _, html, text = sites[0]
    duplicate_rows = [
        (n, "http://copies.example/", html, text) for n in (-1, -1, -2, -3)
    ]
    edge_case_rows = [
        (None, None, html, text),
        (-4, "no url", None, ""),
        (-5, sites[0][1], "", ""),
    ]
    rows = sites + duplicate_rows + edge_case_rows
    articles_df = extract_articles(
        with_conflicting_columns(make_df(spark, [row[:3] for row in rows], PAGE_SCHEMA))
    )
    assert_same_rows(
        articles_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_multi_stage_wrapper_merge_counts_every_page(spark, sites, without_broadcasts):
    pages_df = make_df(spark, [row[:3] for row in sites], PAGE_SCHEMA)
    wrappers_df = infer_wrappers(pages_df, layouts_per_merge=4)
    page_counts = [max(slot[0] for slot in row.slots) for row in wrappers_df.collect()]
    assert page_counts == [30] * len(TEMPLATES)
    table_wrapper = wrappers.render(
        wrappers.decode(*wrappers_df.where("host = 'site4.example'").first()[1:3])
    )
    assert table_wrapper.startswith(
        "<table><tr><td><ul>(<li>#text</>)+</></><td><h2>#text</>("
    )
    assert_same_rows(
        extract_articles(pages_df, wrappers_df).select("text"),
        [row[3:] for row in sites],
    )


@pytest.mark.parametrize("layouts_per_merge", [3, 200])
def test_counts_every_page_when_layouts_exceed_max_slots(spark, layouts_per_merge):
    rng, rows = random.Random(6), []
    # Each synthetic section has its own div classes; the last two exceed a wrapper's slot limit.
    sections = [(name, MAX_SLOTS * 2 // 5, 3) for name in "abcde"]
    for name, num_divs, num_pages in [
        *sections,
        ("f", MAX_SLOTS + 1, 3),
        ("g", MAX_SLOTS + 1, 1),
    ]:
        classes = [name + "".join(rng.choices("qxzjkw", k=9)) for _ in range(num_divs)]
        notice = f'<div class="{name}">Small print of {name}.</div>' * (num_pages > 1)
        for _ in range(num_pages):
            title, *texts = (generate_line(rng, 4) for _ in range(num_divs + 1))
            body = "".join(map('<div class="{}">{}</div>'.format, classes, texts))
            html = f'<article><h1>{title}</h1><div class="y">Tell a friend.</div>{notice}{body}'
            rows.append(
                (len(rows), "http://varied.example/", html, "\n".join([title, *texts]))
            )
    pages_df = make_df(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    wrappers_df = infer_wrappers(pages_df, layouts_per_merge)
    articles = sorted(extract_articles(pages_df, wrappers_df).collect())
    assert [row.page_id for row in articles if row.text == rows[row.page_id][3]] == [
        *range(len(rows))
    ]
    assert wrappers_df.count() > 1
    assert {row.slots[0][0] for row in wrappers_df.collect()} == {len(rows)}


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_strips_markup_and_footers_from_sample_pages(spark, small_dir):
    for row in queries.page_articles(spark, small_dir).collect():
        assert row.n_chars == len(row.text) > 0
        assert "<p>" not in row.text and "©" not in row.text
