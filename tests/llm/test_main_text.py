"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from callyield.llm import main_text
from callyield.llm.html_blocks import Zone, extract_blocks
from callyield.llm.main_text import extract_main_text
from callyield.llm.queries import page_texts
from callyield.llm.suffix_array import repeats, suffix_array
from callyield.operators.frames import create_local_df
from tests.llm.support import collect_by_id, random_text
from tests.support.compare import assert_rows
from tests.support.tables import read_table_rows

BOILERPLATE = "Our newsletter brings you the finest nonsense of the week every Friday"


def pages(spark, rows):
    df = create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return df.selectExpr("*", "1 AS host", "1 AS text", "1 AS shard")


def extract_texts(spark, host_pages):
    rows = [
        (page_id, f"https://{host}/{page_id}", page)
        for page_id, (host, page) in enumerate(host_pages)
    ]
    return [
        row.text
        for _, row in sorted(
            collect_by_id(extract_main_text(pages(spark, rows)), "page_id").items()
        )
    ]


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_suffix_array_and_repeats_match_brute_force(depth):
    tokens = np.random.default_rng(depth).integers(0, 2, 400)
    page_ids = np.arange(400) // 50
    order, _ = suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(400)]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    page_counts = Counter(
        ngram
        for offset in range(0, 400, 50)
        for ngram in set(prefixes[offset : offset + 51 - depth])
    )
    repeated_ngrams = [prefixes[start] for start in repeats(tokens, page_ids, depth, 3)]
    assert sorted(repeated_ngrams) == sorted(
        ngram for ngram, count in page_counts.items() if count >= 3
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a<b>b</b> <i>c</i>\n\t d<br>e<p>f &amp;lt; &#233;&nbsp;g",
            ["ab c d", "e", "f &lt; é g"],
        ),
        (
            '<script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            '<div class="ad"><div>buy</div>now</div>yes<form><p>name</form><div id=comments><p>first!</div>',
            ["yes"],
        ),
        (
            '<p class="cookie-notice">agree<p>text <span hidden>no</span> more',
            ["text", "more"],
        ),
        (
            '<body class="has-sidebar"><div class="with-ads shadow">text</div><svg/>too</i></div>',
            ["text", "too"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>title</h1>by me</header>body",
            ["title", "body"],
        ),
        ("text<script>never closed", ["text"]),
        ("<a " * 100_000, []),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_like_a_browser(page, expected):
    assert [
        block.text for block in extract_blocks(page) if block.zone != Zone.FURNITURE
    ] == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2_000])
def test_removes_untagged_template_regardless_of_shard_size(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(main_text, "SHARD_BYTES", shard_bytes)
    middle_texts = [random_text(99, 20)] * 2 + ["so"] * 22
    bodies = [
        f"{random_text(seed, 3)}</p><p>{middle}</p><p>{random_text(-seed, 40)}"
        for seed, middle in enumerate(middle_texts, 1)
    ]
    template = f"<div>{BOILERPLATE}</div><div><p>{{}}</p></div><div>{random_text(77, 12)} page {{}}</div>"
    host_pages = [
        ("a.example", template.format(body, i)) for i, body in enumerate(bodies)
    ]
    host_pages += [("b.example", template.format(body, 0)) for body in bodies[5:8]] + [
        ("c.example", BOILERPLATE)
    ]
    assert extract_texts(spark, host_pages) == [
        body.replace("</p><p>", " ") for body in bodies + bodies[5:8]
    ] + [BOILERPLATE]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2_000])
def test_removes_multiple_templates_per_host_but_keeps_duplicate_pages(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(main_text, "SHARD_BYTES", shard_bytes)
    templates = [
        "<p>{}</p>".join(
            f"<div>{random_text(3 * n + part, 12)}</div>" for part in range(3)
        )
        for n in range(8)
    ]
    bodies = [
        (random_text(100 + seed, 40), random_text(200 + seed, 40)) for seed in range(40)
    ]
    duplicates = [random_text(300, 50)] * 6 + [
        f"{random_text(301, 30)}<p>{random_text(302, 30)}<p>read {n} times"
        for n in range(6)
    ]
    html_pages = [
        templates[i % 8].format(*body) for i, body in enumerate(bodies)
    ] + duplicates
    expected = [" ".join(body) for body in bodies] + [
        duplicate.replace("<p>", " ") for duplicate in duplicates
    ]
    assert (
        extract_texts(spark, [("a.example", page) for page in html_pages]) == expected
    )


def test_keeps_all_sections_without_article_tag(spark):
    layouts = [
        "<main><section><h1>{}</h1><p>{}</p></section><section><h2>{}</h2><p>{}</p></section></main>",
        "<section><h1>{}</h1><p>{}</p></section><section><h2>{}</h2><p>{}</p></section>",
        "<div><h1>{}</h1><p>{}</p></div><div><p>{}</p><p>{}</p></div>",
    ]
    parts = "T", random_text(1, 600), "U", random_text(2, 400)
    template = "<nav>home</nav>{}<div class=ad>buy</div><p><a href=/>more</a>"
    host_pages = [
        (f"{i}.example", template.format(layout.format(*parts)))
        for i, layout in enumerate(layouts)
    ]
    assert extract_texts(spark, host_pages) == [" ".join(parts)] * 3


def test_removes_untagged_ads_and_comments_only_when_repeated(spark):
    template = f"<div><h1>site</h1>{random_text(1, 9)}</div><div>{{}}<div><p>{random_text(2, 20)}<p>{random_text(3, 20)}</div></div>"
    layouts = [
        "<div><h1>{}</h1><p>{}<div><p>{}</div></div>",
        "<div><div><h1>{}</h1></div><div>{}<br>{}</div></div>",
    ]
    articles = [
        (random_text(seed, 5), random_text(seed + 1, 90), random_text(seed + 2, 4))
        for seed in (4, 7)
    ]
    html_pages = [
        template.format(layout.format(*parts))
        for layout, parts in zip(layouts, articles)
    ]
    host_pages = zip(
        ["both.example", "both.example", "0.example", "1.example"], html_pages * 2
    )
    article_texts = [" ".join(parts) for parts in articles]
    full_texts = [
        f"site {random_text(1, 9)} {text} {random_text(2, 20)} {random_text(3, 20)}"
        for text in article_texts
    ]
    assert extract_texts(spark, host_pages) == article_texts + full_texts


def test_removes_only_site_wide_boilerplate_inside_article_tag(spark):
    bodies = [
        f"{random_text(seed, 60)} {random_text(99, 30) if seed % 2 else 'odd'} {seed}"
        for seed in range(20)
    ]
    host_pages = [
        ("a.example", f"<p>{seed}</p><article><p>{body} {BOILERPLATE}</p>")
        for seed, body in enumerate(bodies)
    ]
    host_pages += [
        ("copies.example", f"<nav>home</nav><article>{bodies[0]}</article>")
    ] * 12
    assert extract_texts(spark, host_pages) == bodies + [bodies[0]] * 12


@pytest.mark.parametrize("contents", [1, 400])
def test_duplicate_ids_and_urls_do_not_skew_shards(spark, monkeypatch, contents):
    monkeypatch.setattr(main_text, "SHARD_BYTES", 20_000)
    rows = [
        (None, "https://a.example/", f"<article>{random_text(i % contents, 20)}")
        for i in range(400)
    ]
    shard_sizes = [
        size
        for _, size in main_text._parse_and_shard_pages(pages(spark, rows))
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert sum(shard_sizes) == 400 and max(shard_sizes) < 100


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = random_text(1, 100_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "no url", "<p>a"),
        (2, "no url", "<p>a"),
    ]
    rows += [(3, "//x", "<nav>b"), (4, "//y", long_text)]
    expected_texts = ["", "", "a", "a", "", long_text]
    assert_rows(
        extract_main_text(pages(spark, rows)),
        [(*row[:2], text) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages(spark, [])).collect() == []
