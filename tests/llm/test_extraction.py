"""Tests for main text extraction and wrapper induction. All pages defined here are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimcast.llm.extraction import extract_main_text, induce_wrappers
from claimcast.llm.jobs import page_main_texts
from claimcast.llm.wrappers import extract_article, induce_wrapper, load_wrapper
from tests.llm.support import generate_text, read_table_rows, create_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string, text int, host string, wrapper string, row int"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><div class="cookie-notice">{ad}
        </div><main><article><header><h1>{title}</h1></header>{first}<div class=ad>{ad}</div>{rest}
        <footer>{ad}</footer></article><section id=comments><article>{comment}</article></section>
        </main><aside>{ad}</aside><form><label>{ad}</label></form>""",
    "classes": """<form><div class="page has-sidebar"><div id=topMenu>{links}</div><div class=post>
        <div class=post-header><h1>{title}</h1></div><div class=body>{first}{rest}</div></div>
        <div class=comment-list>{comment}</div><div class=sidebar>{ad}</div></div></form>""",
    "opaque": """<div class=q><ul>{links}</ul></div><div class=w>We store what you click.</div>
        <div class=e><div class=r><h1>{title}</h1></div><div class=t>{first}{rest}
        <p>Tell a friend.</p></div><div class=z>{ad}</div></div>
        <div class=u>Made by hand since 1999.</div>""",
    "bare": """<div><div><ul>{links}</ul></div><div>{ad}</div><div><h2>{title}</h2>
        <div>{first}{rest}</div><div><h3>2 comments</h3>{comment}</div><div>{ad}</div></div>
        <div>Written in our spare time.</div></div>""",
    "table": """<table><tr><td>Welcome to our pages<tr><td><ul>{links}</ul><td><h1>{title}</h1>
        {first}{rest}<td>{ad}<tr><td>Write to the editor.</table>""",
}


def generate_site_pages(layout, num_pages, seed=0):
    """Yield (HTML, expected main text) pairs for pages with the given layout."""
    rng = random.Random(seed)
    for _ in range(num_pages):
        title, *blocks = (
            generate_text(rng, n) for n in [4, *rng.choices(range(20, 60), k=5)]
        )
        blocks = blocks[: rng.randint(2, 5)]
        first, *rest = (f"<p>{block}</p>" for block in blocks)
        boilerplate = dict(
            ad=generate_text(rng, 8), comment=f"<p>{generate_text(rng, 300)}</p>"
        )
        page = LAYOUTS[layout].format(
            title=title, first=first, rest="".join(rest), links=LINKS, **boilerplate
        )
        yield page, "\n".join([title, *blocks])


def extract_without_wrapper(page):
    return extract_article(page, load_wrapper(None))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_generalizes_to_unseen_pages(layout):
    wrapper = load_wrapper(
        induce_wrapper(page for page, _ in generate_site_pages(layout, 12))
    )
    for page, text in generate_site_pages(layout, 30, seed=1):
        assert extract_article(page, wrapper) == text


@pytest.mark.parametrize(
    "block", ["<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>"]
)
def test_induces_wrapper_from_very_large_pages(block):
    rng, cases = random.Random(2), []
    for num_blocks in (2500, 1500, 3000, 2000, 1800, 4000):
        title, intro, *blocks = (generate_text(rng, 5) for _ in range(num_blocks))
        rest = "".join(map(block.format, blocks))
        fields = dict(
            title=title, first=f"<p>{intro}</p>", rest=rest, ad=generate_text(rng, 8)
        )
        page = LAYOUTS["opaque"].format(links=LINKS, **fields)
        cases.append((page, "\n".join([title, intro, *blocks])))
    wrapper = load_wrapper(induce_wrapper(page for page, _ in cases[:-1]))
    for page, text in cases[-2:]:
        assert "Tell a friend." in extract_without_wrapper(page)
        assert extract_article(page, wrapper) == text


def test_unmarked_boilerplate_remains_without_wrapper():
    ((page, _),) = generate_site_pages("opaque", 1)
    assert "Tell a friend." in extract_without_wrapper(page)


def test_paragraph_shared_by_few_articles_is_not_boilerplate():
    pages = [
        f"<div>Own site</div><div><h1>Title {n}</h1><p>Both say so.<p>{'own' * n}"
        for n in (8, 9)
    ]
    wrapper = load_wrapper(induce_wrapper(pages))
    assert extract_article(pages[0], wrapper) == f"Title 8\nBoth say so.\n{'own' * 8}"
    assert extract_article("<div>Own site</div>", wrapper) == ""


def test_duplicated_article_is_not_boilerplate():
    (page, text), *others = generate_site_pages("opaque", 3)
    wrapper = induce_wrapper([page] * 10 + [other for other, _ in others])
    assert extract_article(page, load_wrapper(wrapper)) == text
    assert induce_wrapper([page] * 10) is None


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a &amp;\n b&nbsp;&#233;<b>c</b>d<br>e<p>f", "a & b écd\ne\nf"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>a',
            "a",
        ),
        (
            "<article><ul><li>a<li>b</ul><p hidden>c<p><a href=x>d</a><p>e<p>e",
            "a\nb\nd\ne\ne",
        ),
        (
            "<article><h2 id=related>a</h2><pre><span class=comment># b</span></pre>",
            "a\n# b",
        ),
        ("just text < 3", "just text < 3"),
        (
            "<P title='a>b' data-x=\"<p>\">c<DIV CLASS=AD>d</DIV><SCRIPT>e</Script >",
            "c",
        ),
        ("<p>a<svg/>b<script src='x'/>c <a href=/x/>d</a>", "abc d"),
        ("<p>a<!-->b<!-- <p>never closed", "ab"),
        ("<p>a<script>never <p>closed", "a"),
        ("<p>a" + "<b title=' " * 100_000, "a"),
        ("<![odd]>a&#" + "9" * 5000 + ";", "a\ufffd"),
        (
            "<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "after",
            "deep\nafter",
        ),
        ("<nav>a</nav><footer>b</footer>", ""),
    ],
    ids=lambda value: value[:12],
)
def test_parses_html_like_a_browser(page, text):
    assert extract_without_wrapper(page) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & # ; p a li td div h1 main = ' x".split() + [" "]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    page = "".join(fragments)
    assert isinstance(
        extract_article(page, load_wrapper(induce_wrapper([page, page[::-1]]))), str
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, either_plan):
    cases = [
        (f"https://{layout}.test/{n}", *page)
        for layout in LAYOUTS
        for n, page in enumerate(generate_site_pages(layout, 20))
    ]
    long_text = "\n".join(f"block {n}" for n in range(20_000))
    long_page = "<article><p>" + long_text.replace("\n", "<p>")
    cases += [
        cases[0],
        (None, "<p>a", "a"),
        ("x", "", ""),
        ("https://table.test/", None, ""),
    ]
    cases += [("https://semantic.test/long", long_page, long_text)]
    rows = [
        (n or None, url, page, 1, "own", "own", 2)
        for n, (url, page, _) in enumerate(cases)
    ]
    actual = extract_main_text(create_dataframe(spark, rows, PAGES_SCHEMA)).collect()
    assert {row.page_id or 0: row.text for row in actual} == {
        n: case[2] for n, case in enumerate(cases)
    }
    assert {(row.host, row.wrapper, row.row) for row in actual} == {("own", "own", 2)}


def test_detects_template_when_most_pages_are_duplicates(spark, either_plan):
    duplicate, *others = generate_site_pages("opaque", 6)
    cases = [duplicate] * 2000 + others
    rows = [(f"https://mirror.test/{n}", page) for n, (page, _) in enumerate(cases)]
    result_df = extract_main_text(
        create_dataframe(spark, rows, "url string, html string")
    ).select("url", "text")
    assert dict(result_df.collect()) == {
        url: text for (url, _), (_, text) in zip(rows, cases)
    }


def test_host_level_vote_overrides_cohort_boilerplate_false_positives(spark):
    rows = [
        (
            f"https://big.test/{n}",
            page.replace("Made by hand since", "Made" + f" {n}" * (n % 5 > 1)),
        )
        for n, (page, _) in enumerate(generate_site_pages("opaque", 600))
    ]
    pages_df = create_dataframe(spark, rows, "url string, html string")
    ((_, wrapper),) = induce_wrappers(pages_df, cohort_pages=12).collect()
    assert (
        extract_article("<div class=u>Made 1999.</div>", load_wrapper(wrapper))
        == "Made 1999."
    )
    assert (
        extract_article("<div class=w>We store what you click.", load_wrapper(wrapper))
        == ""
    )
    assert (
        induce_wrappers(pages_df.repartition(7), cohort_pages=12).first().wrapper
        == wrapper
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_dataframe(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir", "large_dir"])
def test_job_extracts_article_text_from_every_sample_page(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*?)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in page_main_texts(spark, data_dir).collect()
    } == expected
