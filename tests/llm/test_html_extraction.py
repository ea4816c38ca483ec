import pyarrow as pa
import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from travel_mart.llm.html_extraction import Template, extract_main_text
from travel_mart.llm.html_tokens import Page

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_pages(spark, rows):
    records = [dict(zip(PAGES_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, PAGES_SCHEMA))


def make_text_line(seed, n_words):
    return " ".join(prose(seed, n_words).split())


def make_non_semantic_page(seed, paragraphs):
    """Return HTML whose markup does not identify boilerplate, and the expected article blocks."""
    title = make_text_line(seed, 5)
    links = "".join(
        f"<li><a href=/{n}>{make_text_line(seed + n + 500, 6)}</a>"
        for n in range(2 + seed % 3)
    )
    comments = "".join(
        f"<div class=k7><p>{make_text_line(seed + n + 900, 30)}</div>"
        for n in range(seed % 4)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    html = f"""<html><body class="p{seed}"><div class=k1>{make_text_line(-1, 150)}</div>
        <ul class=k2>{links}</ul>
        <div class=k3><h1>{title}</h1><div class=k4 id="post-{seed}">{body}<p>Tell your friends!</p>
        <ul>{links}</ul></div></div><div class=k5>{make_text_line(seed + 300, 12)}</div>
        <div class=k6>{comments}</div></body></html>"""
    return html, [title, *paragraphs]


def test_host_template_separates_article_from_unmarked_boilerplate(spark):
    originals = [
        [make_text_line(50 * n + k, 40) for k in range(2 + n % 5)] for n in range(12)
    ]
    with_shared_quote = [
        [make_text_line(n + 70, 60), "A saying that several articles quote."]
        for n in range(4)
    ]
    articles = [*originals, *with_shared_quote, *[originals[0]] * 3, ["Brief."]]
    cases = [
        make_non_semantic_page(n, paragraphs) for n, paragraphs in enumerate(articles)
    ]
    cases += [cases[1]] * 20
    rows = [
        (n, f"https://News.example.org:8080/{n}", html)
        for n, (html, _) in enumerate(cases)
    ]
    expected = [(n, blocks) for n, (_, blocks) in enumerate(cases)]

    revisions = [[*originals[3], make_text_line(n, 5)] for n in range(5)]
    rows += [
        (100 + n, "//wiki.example", "<p>".join(["", *r]))
        for n, r in enumerate(revisions)
    ]
    expected += [(100 + n, blocks) for n, blocks in enumerate(revisions)]
    long_article = [make_text_line(n, 20) for n in range(2000)]
    rows += [
        (200, None, None),
        (201, "", ""),
        (202, "::", "<p>".join(long_article)),
        (None, None, "bare"),
    ]
    expected += [(200, []), (201, []), (202, long_article), (None, ["bare"])]

    actual = extract_main_text(
        with_conflicting_columns(make_pages(spark, [*rows, rows[0]]))
    ).collect()
    assert len(actual) == len(rows) + 1
    assert {row.page_id: row.blocks for row in actual} == dict(expected)


def test_rare_layout_on_large_host_gets_separate_template(spark):
    articles = [
        [make_text_line(50 * n + k, 40) for k in range(2 + n % 5)] for n in range(208)
    ]
    cases = [
        make_non_semantic_page(n, paragraphs)
        for n, paragraphs in enumerate(articles[:200])
    ]
    notice = "<p>Prices may change without notice.</p>"
    cases += [
        (f"<div class=shop><p>{'<p>'.join(a)}{notice}</div>", a) for a in articles[200:]
    ]
    rows = [(n, f"https://example.org/{n}", html) for n, (html, _) in enumerate(cases)]
    actual = extract_main_text(make_pages(spark, rows)).orderBy("page_id").collect()
    assert [row.page_id for row in actual] == list(range(208))
    assert [row.page_id for row in actual if row.blocks != cases[row.page_id][1]] == []


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&#33; &lt;i&gt;\n  c<b>d</b>e<br>f", ["a & b! <i> cde", "f"]),
        (
            '<title>t</title><script>p="</p>"</script><!-- <p>x --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<nav>menu text</nav><div class='top-ad'>buy it now</div><p>x<footer>fine print",
            ["x"],
        ),
        (
            "<form><article><header><h1>T</h1><p>by me</header><p>x<aside>see</aside>",
            ["T", "x"],
        ),
        (
            "<article><p>x</article><div id=comments><article><p>a long reply</article></div>",
            ["x"],
        ),
        (
            "<div class=has-sidebar><p>x<i hidden>y</i></b></td><p><a>z</a> too",
            ["x", "z too"],
        ),
        (
            "<div class=sidebar-left><article><div class=post-header><h1>T</h1></div>x",
            ["T", "x"],
        ),
        (
            "<table><tr><td><p>side<td><p>the story<table><tr><td>1<td>2",
            ["the story", *"12"],
        ),
        ("<body><div><p>side</div><div><p>the story</div>", ["the story"]),
        ("<body><div>one</div><div>and the other</div>", ["one", "and the other"]),
        (
            "<h1>T</h1><div class=a><p>a story</div><div class=b>a longer reply",
            ["T", "a story"],
        ),
        (
            "<div class=a>one<div class=b>box</div>two<div class=c>reply",
            ["one", "box", "two"],
        ),
        ("<article><h1>T</h1>x</article><div class=b>a far longer reply", ["T", "x"]),
        ("<p>cut off <a href='", ["cut off"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: value[:24] if isinstance(value, str) else "",
)
def test_extracts_single_page_without_host_template(html, blocks):
    assert Template(None).article(Page(html)) == blocks


@pytest.mark.parametrize("lead_words", [3, 60])
@pytest.mark.parametrize(
    "tags", [("main", "section"), ("main", "div"), ("div id=x", "section")]
)
def test_extracts_lead_and_named_sections_as_one_article(tags, lead_words):
    (outer, inner), lead, parts = (
        tags,
        make_text_line(1, lead_words),
        [make_text_line(2, 40), make_text_line(3, 40)],
    )
    body = "".join(
        f"<{inner} class=part><div class=text><p>{p}</div></{inner}>" for p in parts
    )
    html = f"<{outer}><h1>T</h1><p>{lead}</p>{body}<section class=comments><p>{make_text_line(4, 90)}"
    assert Template(None).article(Page(html)) == ["T", lead, *parts]


def test_class_crossing_outer_class_boundary_is_not_nested():
    template = Template(
        [{"vector": 1, "members": [2, 4, 6]}, {"vector": 2, "members": [8, 10]}]
    )
    assert template.walk([2, 8, 3, 10, 5, 4, 7, 6]) == ([8, 2, 4], set())
    assert template.walk([2, 8, 4, 10, 6])[1] == {2}
