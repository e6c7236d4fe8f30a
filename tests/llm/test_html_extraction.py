"""Tests for wrapper induction and article extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.llm import wrappers
from pulsemill.llm.articles import extract_article_text
from pulsemill.llm.html_extraction import extract_main_text
from pulsemill.llm.markup import parse_page
from pulsemill.llm.wrappers import Pattern, empty_wrapper
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

MALFORMED_HTML = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <li> <h2> <b> <article> < > <!-- &# x y".split()
    ),
    max_size=30,
).map("".join)


def fit_wrapper(*pages: str) -> Pattern:
    wrapper = empty_wrapper()
    for page in pages:
        wrapper.generalise(Pattern.of(parse_page(page)))
    return Pattern.from_json(wrapper.to_json())


def extract_single_page(page: str) -> str:
    return extract_article_text(page, fit_wrapper(page))


def make_non_semantic_page(n: int) -> tuple[str, str]:
    """Return (HTML, article text) for a page whose markup does not identify boilerplate."""
    blocks = [f"Title {n}", *(generate_text(100 * n + k, 40) for k in range(1 + n % 4))]
    replies = "".join(
        f"<div class=e><p>{generate_text(n + k, 15)}</div>" for k in range(n % 3 * 2)
    )
    page = (
        f"<div class=a><a href=/>Home</a> <a href=/{n}>Topic {n}</a></div>"
        f"<div class=b>{'We value your privacy. ' * 60}</div>"
        f"<div class=c><h1>{blocks[0]}</h1><div class=f>Tell your friends about us.</div>"
        f"{''.join(f'<p>{block}' for block in blocks[1:])}</div><div class=d>{replies}</div>"
    )
    return page, "\n\n".join(blocks)


def test_mismatches_generalise_to_text_slots_optionals_and_repeats():
    wrapper = fit_wrapper(
        "<h1>Shop</h1><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><p>Sale</p><dl><dt>b<dd>2<dt>c<dd>3</dl>",
        "<h1>Shop</h1><dl><dt>d<dd>4</dl>",
    )
    assert str(wrapper) == (
        "<page><h1>#constant</>(<p>#constant</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )


def test_strips_boilerplate_and_markup_and_decodes_entities():
    page = """<!DOCTYPE html><HTML><head><title>No</title><style>p{}</style>
        <script>var end = "</p>no";</script></head><body><form><header><h1>No</h1></header>
        <nav><ul><li><a href="/">No</a></ul></nav><!-- <p>no</p> --><div class="cookie-bar">No</div>
        <main class="has-sidebar"><article><H1 title="a>b">Fish &amp; chips</H1>
        <p><b>One\n\t two<br>th<i>re</i>e<p>1 &lt; 2, and 2 < 3&#33; <button>No</button>
        <div class="adSlot">No</div><ul><li>a<li>b <a href=x>link</a> c</ul><p hidden>No</p>
        <section id="comments"><article><p>No, no, no</p></article></section></article>
        <aside>No</aside></main><footer>No"""
    assert (
        extract_single_page(page)
        == "Fish & chips\n\nOne two three\n\n1 < 2, and 2 < 3!\n\na\n\nb link c"
    )


def test_boilerplate_classes_are_ignored_on_body_and_inside_code():
    page = '<body class="sidebar-left">a<span class=ad>No</span><pre><i class=comment># b</i></pre>'
    assert extract_single_page(page) == "a\n\n# b"


def test_article_with_unclosed_link_is_not_treated_as_navigation():
    assert (
        extract_single_page(f"<p>See <a href=x>this<p>{generate_text(1)}")
        == f"See this\n\n{generate_text(1)}"
    )


@pytest.mark.parametrize("tag", ["header", "div class=entry-header"])
def test_keeps_headline_in_article_header(tag):
    page = f"""<header><h1>No</h1></header><article>
        <{tag}><div><h1>Title</h1></div><p>No byline</p></{tag.split()[0]}><p>Body</p>
        <aside><header><h1>No</h1></header></aside>
        <div id=comments><article><header><h1>No</h1></header></article></div></article>"""
    assert extract_single_page(page) == "Title\n\nBody"


def test_keeps_template_subheadings_only_above_article_text():
    def make_recipe_page(n: int) -> tuple[str, str]:
        blocks = [
            f"Dish {n}",
            "Ingredients",
            generate_text(n, 20),
            "Method",
            generate_text(10 + n, 60),
        ]
        page = """<article><h2>No section name</h2><h1>{}</h1><h2>{}</h2><p>{}<h2>{}</h2><p>{}
            <h3>No more to read</h3><ul><li><a href=/>Home</a></ul></article>""".format(
            *blocks
        )
        return page, "\n\n".join(blocks)

    pages = [make_recipe_page(n) for n in range(5)]
    wrapper = fit_wrapper(*(html for html, _ in pages))
    assert [extract_article_text(html, wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]


def test_removing_unmarked_boilerplate_requires_multi_page_wrapper():
    pages = [make_non_semantic_page(n) for n in range(12)]
    wrapper = fit_wrapper(*(page for page, _ in pages[:6]))
    assert all(
        extract_article_text(page, wrapper) == article != extract_single_page(page)
        for page, article in pages
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{teaser}</div><div>{legal}</div>",
        "<div id=a>{menu}</div><div id=b>{teaser}</div><h1>{title}</h1>{body}<div id=c>{legal}",
        "<div id=a><h1>{title}</h1><div id=b>{body}</div><h3>{n} replies</h3><div id=c>{replies}",
        "<table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{legal}<tr><td>{teaser}</table>",
        "<div class=sidebar-left><div class={name}><h1>{title}</h1>{body}</div>{replies}</div>",
        "<div class={name}><h1>{title}</h1>{boxes}</div><div class=x{name}>{legal}</div>",
        "<div class={name}>{legal}</div><div class=x{name}><h2>{title}</h2>{body}</div>",
        "<main><div><h1>{title}</h1>{body}</div><div>{replies}</div></main><article>{teaser}",
    ],
)
def test_extracts_articles_from_non_semantic_layouts(layout):
    def make_page(n: int) -> tuple[str, str]:
        blocks = [generate_text(100 * n + k, 50) for k in range(2 + n % 3)]
        parts = {
            "menu": "<a href=/>Home</a> <a href=/news>All the news</a>",
            "title": f"Title {n}",
            "body": "".join(f"<p>{block}</p>" for block in blocks),
            "boxes": "".join(f"<div>{block}</div>" for block in blocks),
            "lines": "<br> <br>".join(blocks),
            "teaser": generate_text(n, 12),
            "legal": f"<p>{generate_text(1, 200)}</p><p>{generate_text(2, 200)}</p>",
            "replies": "".join(
                f"<div><b>{k}</b><p>{generate_text(n + k, 40)}</div>" for k in range(n)
            ),
        }
        text = "\n\n".join([parts["title"], *blocks])
        return layout.format(n=n, name="abcdefgh"[n] * 3, **parts), text

    pages = [make_page(n) for n in range(8)]
    wrapper = fit_wrapper(*(html for html, _ in pages))
    assert [extract_article_text(html, wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]


def test_extracts_article_when_all_pages_are_duplicates():
    page = "<nav>No</nav><article><h1>Same</h1><p>again</p></article>"
    assert extract_article_text(page, fit_wrapper(*[page] * 5)) == "Same\n\nagain"


def test_extracts_content_beyond_wrapper_size_limit(monkeypatch):
    monkeypatch.setattr(wrappers, "MAX_PARTS", 4)
    pages = ["<article><p>a</article>", "<article><h2>b</h2><p>c<pre>d</pre></article>"]
    assert extract_article_text(pages[1], fit_wrapper(*pages)) == "b\n\nc\n\nd"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_single_page(f"<article>{'<div>' * 3000}a<nav>No</nav><p>b") == "a\n\nb"
    )
    tags = [
        ("p", "h2", "pre")[len(word) % 3] for word in generate_text(1, 3000).split()
    ]
    body = "".join(f"<{tag}>{n}</{tag}>" for n, tag in enumerate(tags))
    assert extract_single_page(f"<article>{body}") == "\n\n".join(map(str, range(3000)))


@given(st.lists(MALFORMED_HTML, min_size=1, max_size=4))
@settings(deadline=None)
def test_handles_malformed_html(pages):
    wrapper = fit_wrapper(*pages)
    assert wrapper.pages == len(pages)
    assert all(
        extract_article_text(page, wrapper).count("x") <= page.count("x")
        for page in pages
    )


@pytest.mark.usefixtures("either_way")
def test_skewed_host_and_edge_case_rows(spark):
    site_rows = [
        (n, f"https://Big.example:80/{n}", *make_non_semantic_page(n))
        for n in range(40)
    ]
    edge_cases = [
        (50, "http://long.example", f"<p>{LONG_TEXT}", LONG_TEXT),
        (None, None, "<p>é</p>", "é"),
        (None, None, "<p>é</p>", "é"),
        (51, "no host", None, ""),
        (51, "", "<nav>No</nav>", ""),
    ]
    schema = "page_id long, url string, html string, text string"
    pages = with_conflicting_columns(
        spark.createDataFrame([*site_rows, *edge_cases], schema)
    )
    expected = [
        (page_id, url, text, len(text))
        for page_id, url, _, text in [*site_rows, *edge_cases]
    ]
    assert_rows_equal(extract_main_text(pages), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize(
    "embedded",
    [
        "<video src='a.mp4'><p>Your browser cannot play this.</p></video>",
        "<object><object>No plug-in.</object><p>Get the player.</p></OBJECT>",
        "<svg><svg/><svg><text>x axis</text></svg><text>y axis</text></svg>",
        "<template><template>inner</template><p>outer</p></template>",
        "<script>document.write('<script>')</script>",
        "<svg><path d='M0 0'>",
        "<video>" * 50_000,
    ],
    ids=[
        "media",
        "objects",
        "drawings",
        "templates",
        "raw text",
        "unclosed",
        "many unclosed",
    ],
)
def test_removes_embedded_content_and_keeps_following_text(embedded):
    page = f"<article><p>Before.</p>{embedded}<p>After.</p></article>"
    assert extract_article_text(page, empty_wrapper()) == "Before.\n\nAfter."
