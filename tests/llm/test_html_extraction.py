import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskladder.llm.dom import parse
from riskladder.llm.html_extraction import (
    ExtractionSettings,
    select_article_by_markup,
    extract_main_text,
)
from tests.llm.helpers import make_partitioned_df, sort_rows, prose

SCHEMA = "page_id long, url string, html string"


def extract_text_by_markup(html):
    page = parse(html)
    return page.text(select_article_by_markup(page, set(page.elements)))


def make_non_semantic_page(blocks, slogan="All the news that we made up"):
    """Build a page with no semantic tags or class names that identify the article."""
    paragraphs = "".join(f"<p>{block}" for block in blocks)
    return (
        f'<div class="a"><div>{slogan}</div><ul><li>Home<li>World<li>Sport</ul></div>'
        f'<div class="b"><div class="c">{paragraphs}<div class="d">Tell a friend</div></div>'
        "<div>Buy our mug</div></div><table><tr><td>Printed on recycled pixels</table>"
    )


def extract_page_texts(spark, rows, settings=ExtractionSettings()):
    return {
        row.page_id: row.text
        for row in extract_main_text(
            make_partitioned_df(spark, rows, SCHEMA), settings
        ).collect()
    }


@pytest.mark.parametrize("use_markup", [False, True])
def test_style_tree_removes_boilerplate_without_semantic_markup(spark, use_markup):
    rng = random.Random(0)
    articles = [
        ["A shared lead.", *(prose(rng, 20) for _ in range(rng.randint(1, 5)))]
        for _ in range(12)
    ]
    articles += [articles[0]] * 30
    rows = [
        (n, f"HTTPS://News.example.com:443/{n}", make_non_semantic_page(blocks))
        for n, blocks in enumerate(articles)
    ]
    actual = extract_page_texts(spark, rows, ExtractionSettings(use_markup=use_markup))
    assert actual == {n: " ".join(blocks) for n, blocks in enumerate(articles)}


def test_removes_rotating_boilerplate_but_keeps_shared_article_text(spark):
    rng = random.Random(3)
    slogans = [prose(rng, 6) for _ in range(15)]
    articles = [
        [prose(rng, 20) if n % 3 else "The same lead", prose(rng, 20)]
        for n in range(60)
    ]
    rows = [
        (n, "http://a.example/", make_non_semantic_page(blocks, slogans[n % 15]))
        for n, blocks in enumerate(articles)
    ]
    actual = extract_page_texts(spark, rows, ExtractionSettings(use_markup=False))
    assert actual == {n: " ".join(blocks) for n, blocks in enumerate(articles)}


def test_template_detection_is_per_host_and_ignores_duplicate_pages(spark):
    rng = random.Random(1)
    rows = [
        (n, f"http://site{n}.example/", make_non_semantic_page([prose(rng, 9)]))
        for n in range(5)
    ]
    rows += [
        (n, "http://copies.example/", make_non_semantic_page(["The only article"]))
        for n in range(5, 10)
    ]
    assert all(
        text.startswith("All the news")
        for text in extract_page_texts(spark, rows).values()
    )


def test_near_duplicate_pages_keep_full_article(spark):
    page = "<nav>Home</nav><article><h1>Title</h1><ul><li>same</ul><div>same too</div><p>take {}</p></article>"
    rows = [(n, "http://a.example/", page.format(n)) for n in range(4)]
    assert extract_page_texts(spark, rows) == {
        n: f"Title same same too take {n}" for n in range(4)
    }


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(2), 100_000)
    rows = [
        (1, None, "<p>no url"),
        (2, "http://a.example", None),
        (3, "", ""),
        (None, "::", "plain & simple"),
    ]
    rows += [(4, "http://a.example", "<p>twice")] * 2 + [
        (5, "http://a.example", "<div>" * 5000 + long_text)
    ]
    result_df = extract_main_text(
        make_partitioned_df(spark, rows, SCHEMA).selectExpr(
            "*", "1 AS text", "1 AS host", "1 AS page"
        )
    )
    texts = ["no url", "", "", "plain & simple", "twice", "twice", long_text]
    expected = [(page_id, url, text) for (page_id, url, _), text in zip(rows, texts)]
    assert sort_rows(result_df.select("page_id", "url", "text").collect()) == sort_rows(
        expected
    )
    assert extract_main_text(make_partitioned_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<P>a &amp;lt; b&#233;&#x41;&copy;&nbsp;\n c<br>d</P><p>e<b>f</b>g < h",
            "a &lt; béA© c d efg < h",
        ),
        (
            '<title>t</title><script>var x="</p><p>no";</script><style>p{}</style><!-- <p>no --><p>yes',
            "yes",
        ),
        (
            '<p title="a > b" data-x=it\'s>yes</p></div></span><img alt="no"><a href',
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>yes</p><aside>a</aside><form>f</form><footer>f</footer>",
            "yes",
        ),
        (
            '<div id="cookieNotice">c</div><div class="ad-slot">a</div><div class="lead download">yes</div>',
            "yes",
        ),
        (
            '<p>y<span hidden>no</span>es</p><p style="display: none">no<p>too<button>no</button>',
            "yes too",
        ),
        (
            "<div>stray</div><article><header><h1>T</h1><p>by X</p></header><p><b>a<br><p>b</article>",
            "T a b",
        ),
        (
            '<main><p>yes</p><section id="comments"><article><p>a much longer comment</article></section></main>',
            "yes",
        ),
        (
            '<form><div class="page sidebar-left"><h1>T</h1><p>the story</p><div class=sidebar>s',
            "T the story",
        ),
        (
            "<div class=a><h1>T</h1><p>the whole story</div><div class=b><p>Nice one!</div>",
            "T the whole story",
        ),
        (
            "<section><h1>T</h1><p>the first part</section><section><p>more</section>",
            "T the first part more",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<ul><li><a>One</a><li><a>Two</a></ul><div><p>See <a>this</a> too.<p><a>Link</a></div>",
            "See this too. Link",
        ),
    ],
)
def test_markup_parsing_matches_browser_behaviour(html, text):
    assert extract_text_by_markup(html) == text


def test_decodes_numeric_character_references_of_any_length():
    assert extract_text_by_markup(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a> </a> <h1> </h2> <td> <tr> <article> <nav> <!-- < > x".split()
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    text = extract_text_by_markup("".join(fragments))
    assert text == " ".join(text.split())
