"""Test HTML extraction on synthetic sites with known article text."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import html_extraction
from ebbwatch.llm.html_blocks import parse_blocks
from ebbwatch.llm.html_extraction import extract_main_text
from ebbwatch.sources.tables import create_local_df
from tests.llm.corpus import random_text, with_clashing_columns


def pages(spark, records):
    df = create_local_df(spark, records, "page_id long, url string, html string")
    return with_clashing_columns(df.coalesce(2))


def make_non_semantic_page(site, paragraphs, page_number):
    """Build a page whose markup does not distinguish boilerplate from article text."""
    menu = "".join(f"<div>{site}-section-{entry}</div>" for entry in range(5))
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"{menu}{body}<div>All rights to this text are reserved by {site}, page {page_number}</div>"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><p>a</p>",
            ["a"],
        ),
        ("<p> a\n\t<b>b</b>c<p>d<br>e", ["a bc", "d", "e"]),
        ("&amp;amp; &#233;&nbsp;&lt;p&gt;", ["&amp; é <p>"]),
        (
            "<p>x</p><article><header><h1>a</h1></header>b<footer>x</footer></article>",
            ["a", "b"],
        ),
        (
            "<article>a<div class='ad-slot'>x</div>b<form>x</form><aside>x</aside>",
            ["a", "b"],
        ),
        (
            "<article>a</article><section id=comments><article>x</article></section>",
            ["a"],
        ),
        (
            "<div class=has-sidebar><main><p>a <span class=ad>x</span> b</main></div>",
            ["a b"],
        ),
        (
            "<p class=notice>x<p>a<ul><li class=share>x<li>b</ul><p hidden>x<p>c",
            ["a", "b", "c"],
        ),
        (
            "<header>x</header><div><a>x</a> <a>y</a></div><p>a <a>link</a></i></div>",
            ["a link"],
        ),
        (
            "<h2 id=related-work>a</h2><pre>b <span class=comment>c</span></pre>",
            ["a", "b c"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<div class='page-with-sidebar tag-social'><p>a</p><div id=SideBar>x</div></div>",
            ["a"],
        ),
        ("<p>a</p><div class=userComments>x</div><ol class=replies><li>x</ol>", ["a"]),
        (
            "<body style='display:none'><p style='color:red; DISPLAY: none'>x<p style>a",
            ["a"],
        ),
        (
            "<p style='backface-visibility:hidden'>a<p style='visibility:hidden'>x",
            ["a"],
        ),
    ],
    ids=range(15),
)
def test_markup_rules_filter_boilerplate(html, expected):
    assert [
        block.text for block in parse_blocks(html) if not block.is_furniture
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <!-- --> &# x ; ' = p li svg script ".split(" "))
    )
)
def test_malformed_html_never_raises(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_blocks("".join(fragments))
    )


def test_block_frequency_alone_removes_boilerplate_for_small_and_split_hosts(
    spark, monkeypatch
):
    monkeypatch.setattr(html_extraction, "GROUP_BYTES", 40_000)
    articles = [
        [random_text(seed, 3), random_text(-seed, 60)] for seed in range(1, 200)
    ]
    articles[0].append(
        "They say: All rights to this text are reserved by large, and go on and on"
    )
    articles[1].append(random_text(0, 50_000))
    sites = ["large"] * 195 + ["small"] * 4
    records = [
        (
            page_id,
            f"https://{site}.example:{page_id}/",
            make_non_semantic_page(site, paragraphs, page_id),
        )
        for page_id, (site, paragraphs) in enumerate(zip(sites, articles, strict=True))
    ]
    actual = extract_main_text(pages(spark, records)).drop("url").collect()
    assert sorted(actual) == [
        (i, "\n".join(article), 6, 0) for i, article in enumerate(articles)
    ]


@pytest.mark.parametrize("group_bytes", [4_000, 10**9], ids=["split", "whole"])
def test_frequency_thresholds_apply_per_host_regardless_of_splitting(
    spark, monkeypatch, group_bytes
):
    monkeypatch.setattr(html_extraction, "GROUP_BYTES", group_bytes)
    notice_5_pct, notice_2_pct, rare_notice = (
        random_text(seed, 20) for seed in (1_001, 1_002, 1_003)
    )
    notices = [notice_5_pct] * 20 + [notice_2_pct] * 8 + [rare_notice] * 7 + [""] * 364
    site_pages = [
        (
            f"<p>{notice}<p>{random_text(i, 30)}",
            (f"{notice}\n" if notice == rare_notice else "") + random_text(i, 30),
        )
        for i, notice in enumerate(notices)
    ]
    site_pages += [site_pages[30]] * 200 + [(None, "")] * 50
    pages_by_host = {
        "a": site_pages,
        "b": [(f"<p>{notice_5_pct}<p>b", f"{notice_5_pct}\nb")] * 100,
    }
    pages_by_host["blank"] = [(None, "")] * 100
    rows = [
        (f"http://{host}.example/", *page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    records = [(i, url, html) for i, (url, html, _) in enumerate(rows)]
    actual = (
        extract_main_text(pages(spark, records)).select("page_id", "text").collect()
    )
    assert sorted(actual) == [(i, text) for i, (*_, text) in enumerate(rows)]


def test_block_frequency_includes_groups_where_block_is_rare(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "GROUP_BYTES", 50_000)
    at_threshold = [random_text(seed, 12) for seed in range(5_000, 5_020)]
    below_threshold = [random_text(seed, 12) for seed in range(6_000, 6_020)]
    notices = at_threshold * 40 + below_threshold * 39 + [""] * 420
    records = [
        (i, "http://a.example/", f"<p>{notice}<p>{i}")
        for i, notice in enumerate(notices)
    ]
    actual = (
        extract_main_text(pages(spark, records)).select("page_id", "text").collect()
    )
    expected_texts = [
        f"{notice}\n{i}" if notice in below_threshold else str(i)
        for i, notice in enumerate(notices)
    ]
    assert sorted(actual) == list(enumerate(expected_texts))


def test_script_heavy_pages_form_groups_large_enough_to_detect_boilerplate(spark):
    script = f"<script>{'f();' * 250_000}</script>"
    articles = [random_text(seed, 40) for seed in range(12)]
    records = [
        (
            page_id,
            "https://heavy.example/",
            script + make_non_semantic_page("heavy", [article], page_id),
        )
        for page_id, article in enumerate(articles)
    ]
    actual = (
        extract_main_text(pages(spark, records)).select("page_id", "text").collect()
    )
    assert sorted(actual) == list(enumerate(articles))


def test_keeps_shared_article_blocks_unless_on_nearly_all_pages(spark):
    quote = random_text(50, 30)
    share_prompt = "Please tell all your friends about this article"
    articles = [
        [random_text(seed % 8, 40), *[quote] * (seed % 2)] for seed in range(12)
    ]
    records = [
        (
            i,
            "http://a.example/",
            f"<p>{i}</p><article><p>{'<p>'.join([*article, share_prompt])}</article>",
        )
        for i, article in enumerate(articles)
    ]
    actual = (
        extract_main_text(pages(spark, records)).select("page_id", "text").collect()
    )
    assert sorted(actual) == [
        (i, "\n".join(article)) for i, article in enumerate(articles)
    ]


def test_handles_duplicate_hostless_and_blank_pages(spark):
    text = random_text(1, 20)
    duplicates = [(1, "http://copies.example/", text)] * 4
    hostless = [
        (None, url, f"{text}\n{url!r}") for url in (None, "", "not a url", "/path")
    ]
    blank = [
        (2, "http://blank.example/", content) for content in (None, "", "some words")
    ]
    expected = duplicates + hostless + blank
    records = [
        (*key, content and content.replace("\n", "<p>")) for *key, content in expected
    ]
    actual = (
        extract_main_text(pages(spark, records))
        .select("page_id", "url", "text")
        .collect()
    )
    assert Counter(actual) == Counter(
        (*key, content or "") for *key, content in expected
    )
    assert extract_main_text(pages(spark, [])).collect() == []
