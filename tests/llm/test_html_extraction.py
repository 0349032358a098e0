"""Tests for HTML main-text extraction. All pages and URLs are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from runprism.llm import queries
from runprism.llm.html_extraction import (
    _rank_candidates,
    extract_main_text,
    learn_content_paths,
)
from runprism.llm.html_layout import PageLayout
from runprism.llm.tables import SCHEMAS, read_table
from tests.llm.corpora import prose, with_conflicting_columns

LONG_TEXT = "Something else entirely, at some length. " * 9

SINGLE_PAGE_CASES = {
    "furniture of every kind": (
        f"""<html><head><title>Tab</title><style>p{{}}</style><script>x = "</p><p>no";</script></head><body>
        <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookieNotice">{LONG_TEXT}</div>
        <main><article><header><h1>Title</h1></header><p>One<span class="ad">Buy</span>.</p><div class=advert>Buy</div>
        <!-- <p>no</p> --><p hidden>no</p><p>Two <a href="x>y">linked</a>.</p><form><p>Sign up</p></form>
        <ul><li><a href=a>Next</a><li><a href=b>Back</a></ul><section id="comments"><article><p>{LONG_TEXT}</p></article>
        </section></article><aside><p>{LONG_TEXT}</p></aside></main><footer>{LONG_TEXT}</footer>""",
        "Title\nOne.\nTwo linked.",
    ),
    "references and white space": (
        "<article><p> a &amp;amp;\n\tb&nbsp; &lt;p&gt; &#233;&#x1F642; <b>bo</b>ld 1 < 2</p><p> </p></article>",
        "a &amp; b <p> é🙂 bold 1 < 2",
    ),
    "unclosed tags": (
        "<ARTICLE><p><b>one<br><p>two<ul><li>three<li>four</ul>five<p",
        "one\ntwo\nthree\nfour\nfive",
    ),
    "sections, quotes and tables": (
        f"<div><section><p>{LONG_TEXT}</section><section><blockquote>q</blockquote><table><tr><td>a<td>b</table></section>",
        f"{LONG_TEXT.strip()}\nq\na\nb",
    ),
    "a title beside the body": (
        '<div class="x"><h1>Title</h1><div class="y"><p>The body of it.</p></div></div><div class="z">Else</div>',
        "Title\nThe body of it.",
    ),
    "a title before the content": (
        f'<h1>Title</h1> <div class="content"><p>{LONG_TEXT}</p></div><div>Else</div>',
        f"Title\n{LONG_TEXT.strip()}",
    ),
    "chapters whose anchors look like furniture": (
        """<article><section id="discussion"><p>One</section>
        <section id="related-work"><h2>Related work</h2>Two</section>
        <h2 id="market-share">Three</h2><h3><span id="Social_life">Four</span></h3>
        <div id="cookies"><h2>5. Cookies</h2>Five</div></article>""",
        "One\nRelated work\nTwo\nThree\nFour\n5. Cookies\nFive",
    ),
    "furniture that only its id names": (
        """<article><p>Text</p><div id="ad-slot">Buy</div><div id="share">Pass it on</div>
        <section id="related"><h2>Related</h2><a href=a>Another story</a> from us</section>
        <section id="discussion"><h2>Discussion</h2><article>First!</article></section>
        <section id="comments"><h2>Comments</h2><p>Nice</section></article>""",
        "Text",
    ),
    "a header beside a wrapped body": (
        f"<article><header><h1>Title</h1><p>Lead</header><div class=row><div class=article-body><p>{LONG_TEXT}",
        f"Title\nLead\n{LONG_TEXT.strip()}",
    ),
    "a header in main": (
        f"<main><header><h1>Title</h1></header><div class=text><p>{LONG_TEXT}",
        f"Title\n{LONG_TEXT.strip()}",
    ),
    "a table of linked names": (
        "<article><p>Cast</p><table><tr><td><a href=a>Ann Abel</a><td><a href=b>Bo Berg</a></table></article>",
        "Cast\nAnn Abel\nBo Berg",
    ),
    "an article with a misleading class": (
        '<article class="comments-open"><h1>Title</h1><p>Text',
        "Title\nText",
    ),
    "an anchor that is no link": (
        '<a name="top"><article><p>Text</p></article>',
        "Text",
    ),
    "an article in two parts": (
        f'<div class="part"><p>{LONG_TEXT}</p></div><div class="q7">Buy</div><div class="part"><p>The end.</p></div>',
        f"{LONG_TEXT.strip()}\nThe end.",
    ),
    "a page inside one form": (
        '<form><div class="menu">Menu</div><div id="content"><p>Text</p></div></form>',
        "Text",
    ),
    "comments in code": (
        '<article><pre>x <span class="comment"># why</span></pre></article>',
        "x # why",
    ),
    "repeated blocks": ("<article><p>same</p><p>same</p></article>", "same\nsame"),
    "only furniture": ("<nav>Menu</nav><footer><div>Legal</div></footer>", ""),
    "no markup": ("just words", "just words"),
    "an endless reference": (f"<p>&#{'9' * 5000};</p>", "�"),
    "deep nesting": ("<div>" * 20_000 + "deep", "deep"),
    "many blocks": ("<article>" + "<p>block" * 50_000, "\n".join(["block"] * 50_000)),
    "empty": ("", ""),
    "null": (None, ""),
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), SCHEMAS["pages"])


def collect_texts(df) -> dict:
    return {row.page_id: row.text for row in df.collect()}


def render_page(item_id: int, post: str, comments: str) -> str:
    return f'<div class="k1 item-{item_id}"><p>{post}</p></div><div class="k2"><p>{comments}</p></div>'


@pytest.fixture(scope="module")
def single_pages(spark):
    rows = [
        (page_id, None, page)
        for page_id, (page, _) in enumerate(SINGLE_PAGE_CASES.values())
    ]
    extracted = collect_texts(extract_main_text(make_pages_df(spark, rows)))
    return {name: extracted[page_id] for page_id, name in enumerate(SINGLE_PAGE_CASES)}


@pytest.mark.parametrize("name", SINGLE_PAGE_CASES)
def test_extracts_main_text_from_single_page(single_pages, name):
    assert single_pages[name] == SINGLE_PAGE_CASES[name][1]


def test_host_majority_vote_corrects_misleading_page(spark, like_a_cluster):
    typical_rows = [
        (
            page_id,
            f"https://Blog.example/{page_id}",
            render_page(page_id, LONG_TEXT, "Nice."),
        )
        for page_id in range(5)
    ]
    misleading_page = render_page(5, "A short post.", LONG_TEXT)
    misleading_rows = [
        (5, "http://blog.example:80/5", misleading_page),
        (6, "http://other.example/", misleading_page),
    ]
    pages_df = make_pages_df(
        spark,
        [
            *typical_rows,
            *misleading_rows,
            (7, "https://blog.example/about", "<main>Another template.</main>"),
        ],
    )
    extracted = collect_texts(extract_main_text(pages_df))
    assert [extracted[page_id] for page_id in (5, 6, 7)] == [
        "A short post.",
        LONG_TEXT.strip(),
        "Another template.",
    ]
    assert list(map(tuple, learn_content_paths(pages_df).collect())) == [
        ("blog.example", "body>div.item-#.k1", 5 / 8)
    ]
    assert collect_texts(
        extract_main_text(
            make_pages_df(spark, misleading_rows[:1]), learn_content_paths(pages_df)
        )
    ) == {5: "A short post."}


@pytest.mark.parametrize("depth", [7, 8, 30])
def test_vote_distinguishes_deeply_nested_containers(spark, depth):
    def render_nested_page(post: str, comments: str) -> str:
        open_tags = "<div>" * depth
        close_tags = "</div>" * depth
        return f"<div class=k1>{open_tags}{post}{close_tags}</div><div class=k2>{open_tags}{comments}{close_tags}</div>"

    pages = [
        render_nested_page("A short post.", LONG_TEXT),
        *[render_nested_page(LONG_TEXT, "Nice.")] * 5,
    ]
    extracted = collect_texts(
        extract_main_text(
            make_pages_df(
                spark, ((n, "http://a.example", page) for n, page in enumerate(pages))
            )
        )
    )
    assert extracted == dict(enumerate(["A short post.", *[LONG_TEXT.strip()] * 5]))


TEMPLATES = [
    "<nav><a href=/>Home</a></nav><article><header><h1>{0}</h1><p>{1}</header><div class=row><div class=article-body>"
    "<section id=discussion><p>{2}</section></div></div></article><div id=comments><p>{remarks}</div>",
    "<div class=masthead>Site</div><main><header><h1>{0}</h1></header><p>{1}<p>{2}</main><aside>{remarks}</aside>",
    "<div class=a><div class=b><p>{0}<p>{1}<p>{2}</div><div class=c><p>{remarks}</div></div>",
    "<div class=post><div class=post-header><h1>{0}</h1></div><p>{1}<h2 id=market-share>{2}</h2></div>"
    "<footer>{remarks}",
]


def test_multi_template_hosts_yield_all_articles_and_match_reference_vote(
    spark, like_a_cluster
):
    rng, rows, articles = random.Random(5), [], {}
    for page_id in range(240):
        blocks = [" ".join(prose(rng, n_words).split()) for n_words in (4, 12, 40)]
        comments = prose(rng, 200 if page_id % 7 == 0 else 5)
        page = TEMPLATES[page_id % 4].format(*blocks, remarks=comments)
        rows.append((page_id, f"http://host{page_id % 3}.example", page))
        articles[page_id] = "\n".join(blocks)
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == articles

    rankings = [
        [
            (url.removeprefix("http://"), path)
            for path in _rank_candidates(PageLayout(page))
        ]
        for _, url, page in rows
    ]
    page_counts = Counter(key for ranking in rankings for key in ranking)
    votes = Counter(ranking[0] for ranking in rankings)
    expected_paths = [
        (*key, count / (page_counts[key] + 2))
        for key, count in votes.items()
        if 2 * count > max(page_counts[key], 2)
    ]
    assert sorted(
        map(tuple, learn_content_paths(make_pages_df(spark, rows)).collect())
    ) == sorted(expected_paths)


def test_learns_content_path_for_each_host_template(spark, like_a_cluster):
    unambiguous_pages = [
        f'<div class="t{template_id}"><p>{LONG_TEXT}</p></div>'
        for template_id in range(40)
    ] * 9
    ambiguous_pages = [render_page(0, "A short post.", LONG_TEXT)] * 2 + [
        render_page(0, LONG_TEXT, "Nice.")
    ] * 8
    pages_df = make_pages_df(
        spark,
        (
            (n, f"http://a.example/{n}", page)
            for n, page in enumerate(ambiguous_pages + unambiguous_pages)
        ),
    )
    assert collect_texts(extract_main_text(pages_df)) == dict(
        enumerate(["A short post."] * 2 + [LONG_TEXT.strip()] * 368)
    )
    assert learn_content_paths(pages_df).count() == 41


def test_uses_best_matching_path_with_duplicate_or_null_page_ids(spark, like_a_cluster):
    shares = {"absent": 0.9, "z": 0.8, "a": 0.6, "b": 0.6}
    path_rows = [
        ("a.example", f"body>div.{name}", share) for name, share in shares.items()
    ]
    paths_df = spark.createDataFrame(
        path_rows, "host string, path string, share double"
    )
    pages = [
        f"<div class={long_class}>{LONG_TEXT}</div><div class={short_class}>{short_class}</div>"
        for long_class, short_class in ("az", "ba", "zb")
    ]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, "http://a.example", page)
            for page in pages
            for page_id in (1, 1, None)
        ],
    )
    extracted = [row.text for row in extract_main_text(pages_df, paths_df).collect()]
    assert sorted(extracted) == sorted(["z", "a", LONG_TEXT.strip()] * 3)


def test_tied_vote_selects_no_content_path(spark):
    rows = [
        (
            n,
            "http://a.example",
            render_page(n, *[LONG_TEXT, "Nice."][:: 1 if n % 2 else -1]),
        )
        for n in range(4)
    ]
    assert learn_content_paths(make_pages_df(spark, rows)).collect() == []


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [
        (1, "::not a url::", "<p>text"),
        (1, "::not a url::", "<p>text"),
        (None, "", "<p>text"),
    ]
    result_df = extract_main_text(with_conflicting_columns(make_pages_df(spark, rows)))
    assert [
        (row.text, row.host, row.digest, row.winner) for row in result_df.collect()
    ] == [("text", *["extra"] * 3)] * 3
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    extracted = collect_texts(
        queries.page_texts(spark, sample).filter("n_chars = length(text)")
    )
    for page in read_table(spark, sample, "pages").collect():
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page.html, re.S)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        assert extracted[page.page_id] == "\n".join(filter(None, lines))
