"""Test the suffix array against a naive sort, and main text extraction on synthetic sites."""

import html
import random
import re
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frontage.llm import extraction, tallies
from frontage.llm.extraction import (
    UNIQUE,
    TemplateSettings,
    extract_main_text,
    main_text,
    classify_template_blocks,
)
from frontage.llm.html_blocks import Page
from frontage.llm.queries import page_texts, table
from frontage.llm.ragged import Ragged
from frontage.llm.suffix_array import RepeatedSubstrings, suffix_array
from frontage.llm.words import normalize_lines, hash_words, hash_words_by_line
from frontage.operators.rows import literal_table
from tests.llm.made_up import (
    mutate_text,
    sorted_tuples,
    random_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
BLURB = random_text(random.Random(9), 150)
TERMS = random_text(random.Random(10), 30)

# The first two layouts have no markup that distinguishes the template from the article.
LAYOUTS = {
    "bare": f"<p>{BLURB}<h1>{{title}}</h1>{{first}}<p>Advertisement</p>{{rest}}<p>{TERMS}",
    "boxes": f"""<div class="c1"><h1>The Daily Example</h1><a href="/">Home</a> | <a href="/x">{{noise}}</a></div>
        <div class="c2"><div class="c3">{BLURB}</div><div class="c4"><h1>{{title}}</h1>
        <div class="c5">{{first}}<div class="c6">Share this</div>{{rest}}</div>
        <div class="c7"><div class="c8">{{noise}}</div></div></div></div><div class="c9">{TERMS}</div>""",
    "semantic": """<header><h1>{noise}</h1></header><nav>{noise}</nav><div id="cookieNotice">{noise}</div><main>
        <article class="post has-comments"><header><h1>{title}</h1></header>{first}<aside>{noise}</aside>
        <div class="ad-slot">{noise}</div>{rest}<form><label>{noise}</label></form><footer>{noise}</footer>
        <article><p>{noise}</article></article><section id="comments"><p>{noise}</section></main>""",
    "wrapped": """<form><div class="layout-sidebar"><table><tr><td><ul><li><a href=a>{noise}</a><li><a href=b>b</a></ul>
        <td><h1>{title}</h1>{first}{rest}</table></div></form>""",
}


def extract_single_page(source: str) -> str:
    page = Page(source)
    return main_text(page, [UNIQUE] * len(page.blocks))


def render_page(layout: str, blocks: list[str], rng: random.Random) -> str:
    title, first, *rest = blocks
    paragraphs = "".join(f"<p>{block}</p>" for block in rest)
    return LAYOUTS[layout].format(
        title=title, first=f"<p>{first}</p>", rest=paragraphs, noise=random_text(rng, 9)
    )


def make_articles(rng: random.Random, count: int) -> list[list[str]]:
    return [[random_text(rng, size) for size in (5, 30, 3, 40)] for _ in range(count)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    assert suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_cover_marks_tokens_in_substrings_shared_across_pages(pages, length):
    ngrams_by_page = [
        {tuple(page[start : start + length]) for start in range(len(page) - length + 1)}
        for page in pages
    ]
    shared_ngrams = {
        ngram
        for ngrams in ngrams_by_page
        for ngram in ngrams
        if sum(ngram in other for other in ngrams_by_page) >= 2
    }
    expected = [
        any(
            tuple(page[start : start + length]) in shared_ngrams
            for start in range(max(i - length + 1, 0), i + 1)
        )
        for page in pages
        for i in range(len(page))
    ]
    repeats = RepeatedSubstrings.among(Ragged.of_lists(pages, np.uint64), length)
    assert (
        repeats.cover(repeats.spread(np.ones(len(pages), bool)) >= 2).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<P>a &amp;\n\t b&nbsp;&#233;&lt;i&gt; <B>bo</B>ld<BR/>next<p>1 < 2",
            "a & b é<i> bold\nnext\n1 < 2",
        ),
        (
            '<script>x = "</p>y"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes<!-- open',
            "yes",
        ),
        (
            '<title>t</title><p>a<span hidden><span>x</span>y</span><button>z</button>b<p style="display: none">c',
            "ab",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>3<td>4</table></div></article><p>outside",
            "one\ntwo\n3\n4",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        (
            f"<div>{BLURB}</div><div><h1>T</h1><p>a<p>b</div><div><div><p>{BLURB}</div></div>",
            "T\na\nb",
        ),
        (
            "<div id=post-header><h1>T</h1><p id=lead>a</div><div id=text><p>bbb<p>c</div><div>d</div>",
            "T\na\nbbb\nc",
        ),
        ("no markup at all", "no markup at all"),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, "deep"),
    ],
    ids=range(9),
)
def test_extracted_text_matches_browser_rendering(source, text):
    assert extract_single_page(source) == text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_host_template_but_preserves_duplicates_and_quotes(layout):
    rng = random.Random(11)
    articles = make_articles(rng, 12)
    articles += [
        [*articles[0][:3], mutate_text(rng, articles[0][3], 1)] for _ in range(8)
    ]
    articles += [[*article[:3], articles[1][3]] for article in make_articles(rng, 2)]
    sources = [render_page(layout, blocks, rng) for blocks in articles]
    pages = list(map(Page, sources))
    assert list(
        map(main_text, pages, classify_template_blocks(pages, TemplateSettings()))
    ) == list(map("\n".join, articles))
    assert (extract_single_page(sources[0]) == "\n".join(articles[0])) == (
        layout in ("semantic", "wrapped")
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_removes_template_from_sharded_host_without_affecting_other_hosts(
    request, session
):
    rng = random.Random(12)
    articles = make_articles(rng, 300)
    rows = [
        (
            page_id,
            f"https://Big.example.com:8080/{page_id}",
            render_page("bare", articles[page_id], rng),
        )
        for page_id in range(300)
    ]
    rows.append((300, "http://other.example.com/", f"<p>{BLURB}"))
    pages = literal_table(request.getfixturevalue(session), rows, PAGE_SCHEMA)
    actual = extract_main_text(pages, TemplateSettings(shard_bytes=80_000)).drop("url")
    assert dict(actual.collect()) == dict(enumerate([*map("\n".join, articles), BLURB]))


def test_removes_template_when_each_page_fills_a_shard(spark):
    rng = random.Random(14)
    articles = make_articles(rng, 20)
    rows = [
        (page_id, f"https://heavy.example/{page_id}", render_page("bare", blocks, rng))
        for page_id, blocks in enumerate(articles)
    ]
    actual = extract_main_text(
        literal_table(spark, rows, PAGE_SCHEMA), TemplateSettings(shard_bytes=2000)
    )
    assert dict(actual.drop("url").collect()) == dict(
        enumerate(map("\n".join, articles))
    )


def test_sharding_preserves_output_with_rare_boilerplate_duplicates_and_edge_cases(
    spark,
):
    rng = random.Random(15)
    articles = make_articles(rng, 60)
    articles += [
        [*articles[0][:3], mutate_text(rng, articles[0][3], 1)] for _ in range(8)
    ]
    sources = [
        render_page(rng.choice(list(LAYOUTS)), blocks, rng) for blocks in articles
    ]
    boilerplate = random_text(rng, 60)
    sources += [
        f"<article><p>{random_text(rng, 50)}<div class=c0>{boilerplate} day{day}</div></article>"
        for day in range(3)
    ]
    sources += [*[sources[1]] * 10, None, "", "<p>x", "no markup"]
    hosts = ("https://a.example/", "https://b.example/", "no host ")
    rows = [
        (page_id, f"{host}{page_id}", source)
        for host in hosts
        for page_id, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, hosts[0], sources[2]),
        *[(0, "https://empty.example/", None)] * 50,
    ]
    pages = literal_table(spark, rows, PAGE_SCHEMA)

    actual = sorted_tuples(extract_main_text(pages, TemplateSettings(shard_bytes=2000)))

    assert actual == sorted_tuples(extract_main_text(pages))
    assert {url for _, url, text in actual if boilerplate in text} == {
        "no host 68",
        "no host 69",
        "no host 70",
    }


def test_shards_shuffle_about_one_byte_per_word_of_unique_text():
    rng, shards = random.Random(16), []
    for shard_id in range(4):
        pages = [
            Page(f"<p>{' '.join(f'w{rng.randrange(5000)}' for _ in range(1000))}")
            for _ in range(25)
        ]
        keys = {
            "host": ["a.example"] * 25,
            "shard": [shard_id] * 25,
            "shards": [4] * 25,
        }
        shards.append(pa.table(keys | extraction._compress_blocks(pages)))
    run_pass = partial(
        extraction._run_shard_pass, settings=TemplateSettings(shard_bytes=150_000)
    )

    fingerprints = pa.concat_tables(run_pass(shard, []) for shard in shards)
    totals = tallies._sum_key_range(fingerprints)
    totals_by_shard = [
        totals.filter(pc.field("shard") == shard_id) for shard_id in range(4)
    ]
    hashes = pa.concat_tables(
        run_pass(shard, [shard_totals])
        for shard, shard_totals in zip(shards, totals_by_shard)
    )

    assert fingerprints.nbytes + hashes.nbytes < 1.5 * 100_000


def test_later_shard_passes_do_not_recompute_earlier_passes():
    rng = random.Random(17)
    template_settings = TemplateSettings()
    pages = [
        Page(render_page("boxes", blocks, rng)) for blocks in make_articles(rng, 12)
    ]
    keys = {
        "host": ["a.example"] * 12,
        "shard": [0] * 12,
        "shards": [1] * 12,
        "digest": list(range(12)),
    }
    shard = pa.table(keys | extraction._compress_blocks(pages))
    totals = []
    stream_cls = extraction._TokenStream

    with (
        patch.object(stream_cls, "of", wraps=stream_cls.of) as tokenize_spy,
        patch.object(
            stream_cls,
            "fingerprints",
            autospec=True,
            side_effect=stream_cls.fingerprints,
        ) as fingerprint_spy,
    ):
        for _ in extraction.SHARD_AGGREGATION_STEPS:
            totals.append(
                tallies._sum_key_range(
                    extraction._run_shard_pass(shard, totals, template_settings)
                )
            )
        block_labels = extraction._run_shard_pass(shard, totals, template_settings)[
            "verdicts"
        ].to_pylist()

    assert list(map(list, block_labels)) == classify_template_blocks(
        pages, template_settings
    )
    assert (tokenize_spy.call_count, fingerprint_spy.call_count) == (4, 2)


@settings(deadline=None)
@given(st.lists(st.text("aZ9 ,\t\0ßİé—字", max_size=30), max_size=6))
def test_normalize_lines_preserves_words_of_each_block(texts):
    (lines,) = normalize_lines(pa.array(["".join(f"{text}\n" for text in texts)]))
    assert (
        hash_words_by_line(lines).to_arrow()
        == hash_words(pa.array(texts, pa.string())).to_arrow()
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_covered_tokens_are_counted_once_between_any_bounds(pages, length):
    tokens = Ragged.of_lists(pages, np.uint64)
    repeats = RepeatedSubstrings.among(tokens, length)
    is_shared = repeats.spread(np.ones(len(pages), bool)) >= 2
    assert (
        repeats.covered_between(np.arange(repeats.tokens + 1), is_shared).tolist()
        == repeats.cover(is_shared).tolist()
    )
    assert (
        repeats.covered_between(tokens.bounds, is_shared).tolist()
        == tokens.sums(repeats.cover(is_shared)).tolist()
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_text = random_text(random.Random(13), 200_000)
    rows = [
        (1, "http://a.example/", None),
        (2, None, "<p>x"),
        (None, "no url", ""),
        (3, "//b.example", f"<p>{long_text}"),
    ]
    rows += [
        (
            4,
            "http://c.example/",
            "<p>the very same row, again and again, far more often than twice",
        )
    ] * 1500
    actual = extract_main_text(
        with_conflicting_columns(literal_table(spark, rows, PAGE_SCHEMA))
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (page_id, url, (source or "").removeprefix("<p>"))
        for page_id, url, source in rows
    )
    assert extract_main_text(literal_table(spark, [], PAGE_SCHEMA)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, source in table(spark, sample_dir, "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_tuples(page_texts(spark, sample_dir)) == sorted_tuples(expected)
