"""Test that articles are extracted exactly from synthetic sites, with and without semantic markup."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tests.support import collect_by_key, get_data_folder, create_dataframe
from zonesense.llm import queries
from zonesense.llm.dom import parse
from zonesense.llm.main_text import extract_main_text
from zonesense.llm.tree_matching import match_trees, outline
from zonesense.llm.wrappers import extract_cohort

HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <li> <td> <a ' = & # x <!-- <article> <h1> <header>".split()
SITE_TEMPLATES = {
    "labelled": """<header><h1>The Site</h1></header><nav>{menu}</nav><div id="cookie-notice">We bake.</div>
        <main><article><header><h1>{title}</h1><span>5 min</span></header>{body}<div class="ad">{advert}</div>
        <footer>Filed under things</footer><section id="comments"><article><p>{comment}</p></article></section>
        </article><aside>{advert}</aside></main><form><label>Mail</label><button>Go</button></form>""",
    "unlabelled boxes": """<div><div>Welcome to the site that has it all, every day</div><div>{menu}</div>
        <div><h1>{title}</h1>{body}<div>Liked this? Tell a friend.</div></div><div>{advert}</div>
        <div><p>All rights reserved.</p></div></div>""",
    "meaningless names": """<div class="q1">{menu}</div><div class="w"><div class="e"><h2>{title}</h2>{body}
        <p>Read us daily.</p></div><div class="r"><div class="t"><b>reader</b><p>{advert}</p></div></div></div>""",
    "long unlabelled comments": """<div class="c1">{menu}</div><div class="c2"><div class="c3"><h1>{title}</h1>
        <span>by someone</span></div><div class="c4">{body}</div><div class="c5">{comments}</div></div>""",
    "comments in the article's box": """<div id="b1">{advert}</div><div id="b2"><h1>{title}</h1>{body}
        <h3>What readers say</h3>{comments}</div><div id="b3">{menu}</div>""",
    "a title outside the article": """<div><h1>{title}</h1><article>{body}<ul><li>{menu}</ul></article></div>""",
    "a table": """<table><tr><td colspan=2>The Site<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>Imprint</table>""",
    "a form around everything": """<form><div class="has-sidebar"><div><h1>{title}</h1><div class="text">{body}</div>
        </div><div class="sidebar"><p>{comment}</p></div></div></form>""",
}
INSERT_TEMPLATES = {
    "list": "<ul><li>{}</ul>",
    "table": "<table><tr><td>{}</table>",
    "box": "<div class=z>{}</div>",
}


def build_page(
    site: str, seed: int, num_pairs: int = 0, insert: str = "list"
) -> tuple[str, str]:
    """Return a page's HTML and its expected article text.

    The article ends with ``num_pairs`` paragraphs, each followed by an element of type ``insert``.
    """
    blocks = [generate_text(10 * seed + i, 4 + 30 * i) for i in range(3 + seed % 3)]
    extra_blocks = [
        generate_text(10_000 * (seed + 1) + i, 6 if i % 2 else 20)
        for i in range(2 * num_pairs)
    ]
    extra_html = (("<p>{}</p>" + INSERT_TEMPLATES[insert]) * num_pairs).format(
        *extra_blocks
    )
    source = SITE_TEMPLATES[site].format(
        menu="".join(
            f"<a href='/{word}'>{word}</a> "
            for word in generate_text(seed + 5000, 3 + seed % 4).split()
        ),
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]) + extra_html,
        advert=generate_text(seed + 6000, 8),
        comment=generate_text(seed + 7000, 60),
        comments="".join(
            f"<div class=k><b>{i}</b><p>{generate_text(9 * seed + i + 8000, 40)}</div>"
            for i in range(8)
        ),
    )
    return source, "\n\n".join(blocks + extra_blocks)


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_removes_boilerplate_and_keeps_article(site):
    sources, articles = zip(*(build_page(site, seed) for seed in range(8)))
    assert extract_cohort(sources) == list(articles)


def test_handles_multiple_templates_per_host():
    sources, articles = zip(
        *(
            build_page(site, seed + 20 * i)
            for seed in range(8)
            for i, site in enumerate(SITE_TEMPLATES)
        )
    )
    assert extract_cohort(sources) == list(articles)


@pytest.mark.parametrize("insert", INSERT_TEMPLATES)
@pytest.mark.parametrize("pairs", [50, 100, 400])
def test_excludes_comments_regardless_of_article_length(pairs, insert):
    sources, articles = zip(
        *(
            build_page("long unlabelled comments", seed, pairs + seed, insert)
            for seed in range(8)
        )
    )
    assert extract_cohort(sources) == list(articles)


@pytest.mark.parametrize("insert", ["list", "table"])
def test_long_and_short_articles_share_a_template(insert):
    sources, articles = zip(
        *(
            build_page("unlabelled boxes", seed, 2 if seed else 300, insert)
            for seed in range(8)
        )
    )
    assert len({outline(parse(source)).size for source in sources}) == 1
    assert extract_cohort(sources) == list(articles)


@pytest.mark.parametrize("depth", [63, 1200])
@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_articles_at_any_nesting_depth(site, depth):
    sources, articles = zip(*(build_page(site, seed) for seed in range(8)))
    assert extract_cohort(["<div>" * depth + source for source in sources]) == list(
        articles
    )


def test_deeply_nested_end_tags_close_only_matching_elements():
    hidden_html = (
        "<div hidden>"
        + "<div>" * 100
        + "deep"
        + "</div>" * 100
        + "<p>still hidden</p></div>"
    )
    assert extract_cohort([f"{hidden_html}<p>shown</p>"]) == ["shown"]


def test_removing_unlabelled_boilerplate_requires_page_alignment():
    (source, article), (other_source, _) = build_page(
        "unlabelled boxes", 1
    ), build_page("unlabelled boxes", 2)
    assert extract_cohort([source]) == [f"{article}\n\nLiked this? Tell a friend."]
    assert extract_cohort([source, other_source])[0] == article


@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_article_shared_by_duplicate_and_near_duplicate_pages(box):
    shared_text = generate_text(1, 50)
    assert (
        extract_cohort([f"<{box}><p>{shared_text}</p></{box}>"] * 9)
        == [shared_text] * 9
    )
    versions = [
        f"<{box}><p>{shared_text}</p><p>edition {i}</p></{box}>" for i in range(9)
    ]
    assert extract_cohort(versions) == [
        f"{shared_text}\n\nedition {i}" for i in range(9)
    ]
    mirrors = [
        f"<div><a href=/{i}>page {i}</a></div><{box}><p>{shared_text}</p></{box}>"
        for i in range(9)
    ]
    assert extract_cohort(mirrors) == [shared_text] * 9


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>a &amp;lt; b&#233;&#xE9;\t\n c&nbsp;</p><p> </p><p>d<br>e<b>f</b>g",
            "a &lt; béé c\n\nd efg",
        ),
        (
            '<script>x = "<p>no</p>"</script><STYLE>p {}</STYLE><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<article>one<ul><li>two<li><a href=x>three</a></ul><pre>4\n 5</pre>",
            "one\n\ntwo\n\nthree\n\n4 5",
        ),
        (
            "<p>shown<span hidden>not</span> <select><option>no</select>too<p style='display: none'>no",
            "shown too",
        ),
        ("<p>cut off <a href='never", "cut off"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        (
            '<body class="has-sidebar"><h2 id="social-life">On us</h2><p>and more',
            "On us\n\nand more",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_parses_markup_like_a_browser(source, text):
    assert extract_cohort([source]) == [text]


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
@settings(deadline=None)
def test_tolerates_malformed_html(pages):
    assert len(extract_cohort(["".join(fragments) for fragments in pages])) == len(
        pages
    )


def test_tree_matching_preserves_order_and_depth():
    left, right = (
        outline(parse(source))
        for source in ("<ul></ul><div><ol></ol></div><dl>", "<ol></ol><dl></dl><div>")
    )
    score, pairs = match_trees(left, right)
    assert (score, len(pairs)) == (8, 1)
    assert match_trees(left, left)[0] == 4 * left.size


def test_tree_matching_aligns_thousands_of_siblings_in_order():
    siblings_html = "".join(f"<div class=box{i}><p>text</div>" for i in range(2000))
    left, right = (
        outline(parse(source))
        for source in (siblings_html, "<div class=first></div>" + siblings_html)
    )
    score, pairs = match_trees(left, right)
    assert score == 4 * left.size and [pair[:2] for pair in pairs] == [
        (i, i + 1) for i in range(2000)
    ]


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    rows = [
        (seed, f"https://big.example/{seed}", *build_page("unlabelled boxes", seed))
        for seed in range(120)
    ]
    long_text = "\n\n".join(generate_text(seed, 20) for seed in range(5000))
    rows += [
        rows[0],
        (None, None, None, ""),
        (7, "", "", ""),
        (8, "no url", "plain", "plain"),
    ]
    rows += [
        (
            9,
            "http://long.example",
            "<div>" + long_text.replace("\n\n", "</div><div>"),
            long_text,
        )
    ]
    pages_df = create_dataframe(
        spark, rows, "page_id long, url string, html string, text string"
    ).selectExpr("*", "1 AS host")
    actual = extract_main_text(pages_df, cohort_pages=12).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_main_text_query_returns_article_blocks(spark):
    expected = {}
    for row in pq.read_table(f"{get_data_folder('sf0.01')}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected[row["page_id"]] = row["url"], text, len(text)
    assert (
        collect_by_key(queries.main_text(spark, get_data_folder("sf0.01"))) == expected
    )
