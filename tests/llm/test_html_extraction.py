"""Tests for HTML article extraction. All sites and pages are synthetic."""

import html
import random
import re
from itertools import starmap

import pytest

from ordermill.llm.html_articles import extract_site_articles
from ordermill.llm.html_extraction import extract_articles
from ordermill.llm.queries import page_articles, read_table
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_same_rows, rows

LEGAL_BOILERPLATE = "By reading on you accept our terms and our cookies. " * 30
PARAGRAPH_TEMPLATES = {
    "body": "<p>{}</p>",
    "divs": "<div>{}</div>",
    "sections": "<section><p>{}</section>",
}
COMMENT_TEMPLATES = {
    "comments": "<div class=c><div>{}</div><p>{}</p></div>",
    "comment_items": "<li><div>{}</div><p>{}</p></li>",
    "comment_lines": "<p>{}: {}</p>",
}
LAYOUTS = {
    "unmarked blocks": """<div><a href=/>Home</a> <a href=/n>News</a></div><div><p>{legal}</div>
        <div><h1>{title}</h1>{body}<p>Please subscribe.</p></div><div>{advert}</div>
        <section>{comments}</section><div>Printed in Nowhere</div>""",
    "tables": """<table><tr><td><ul><li><a href=/a>{advert}</a></ul><td><h1>{title}</h1>{body}
        <td>{advert}<tr><td>{legal}<td>a<td>b</table>""",
    "comments inside": """<div id=top>Site</div><div class=x7><h1>{title}</h1><div>Print this</div>
        {body}{comments}</div><div class=y>{legal}</div>""",
    "title apart": """<form><div class=k><h1>{title}</h1><div class=m>{body}</div></div>
        <div class=n>{comments}</div><input name=q><button>Go</button></form>""",
    "divs as paragraphs": """<div class=a><div class=b><h1>{title}</h1>{divs}</div>
        <div class=d>{comments}</div><div class=e>{legal}</div></div>""",
    "sections": """<div class=a>{advert}</div><div class=b><h1>{title}</h1>{sections}</div>
        <div class=e>{legal}</div>""",
    "main": """<p>{legal}<main><h1>{title}<svg><g>icon</g></svg></h1>{sections}
        <div><h4>What readers say</h4>{comments}</div></main>""",
    "semantic": """<body class=has-sidebar><header><h1>Site</h1></header><nav>{advert}</nav><main>
        <article><header><h1>{title}</h1><p>by {advert}</p></header><div class=ad-box>{advert}</div>
        {body}<footer>{advert}</footer></article><div id=comments>{comments}</div></main>
        <aside><p>{legal}</aside><script>document.write("<p>{advert}</p>")</script>""",
    "site name as h1": """<div class=top><h1>Site</h1></div><div class=post><h2>{title}</h2>
        <div class=entry>{body}</div></div><div class=z>{comments}</div><div><p>{legal}</div>""",
    "title in a header": """<header><h1><a href=/>Site</a></h1></header><div class=post>
        <div class=entry-header><h1>{title}</h1><p>by {advert}</div><div>{body}</div></div>""",
    "listed comments": """<article><h1>{title}</h1>{body}<h3>Comments</h3><ol>{comment_items}</ol>
        </article><div>{legal}</div>""",
    "listed without a caption": """<div class=a><h1>{title}</h1>{body}<ol>{comment_items}</ol>
        </div><div>{legal}</div>""",
    "boxes in another language": """<article><h1>{title}</h1><div class=z><span>Anzeige</span>
        <p>{advert}</div>{body}<div class=k><h3>Leserbriefe</h3>{comment_lines}</div></article>""",
    "ids of single pages": """<div class=a0><a href=/>Home</a></div><div id={own_id}>
        <h1>{title}</h1>{body}</div><div class=a2>{comment_lines}</div><div>{advert}</div>""",
}


def generate_site(layout, num_pages, seed=14):
    """Generate pages with the given layout and map each page's HTML to its expected article text."""
    rng, pages = random.Random(seed), {}
    for _ in range(num_pages):
        title = generate_text(rng, 5)
        paragraphs = [
            generate_text(rng, rng.randint(10, 80)) for _ in range(rng.randint(1, 6))
        ]
        comments = [
            (generate_text(rng, 2), generate_text(rng, 40))
            for _ in range(rng.randint(0, 6))
        ]
        fragments = {
            name: "".join(map(template.format, paragraphs))
            for name, template in PARAGRAPH_TEMPLATES.items()
        }
        fragments |= {
            name: "".join(starmap(template.format, comments))
            for name, template in COMMENT_TEMPLATES.items()
        }
        page = LAYOUTS[layout].format(
            title=title,
            own_id=title.replace(" ", "-"),
            advert=generate_text(rng, 12),
            legal=LEGAL_BOILERPLATE,
            **fragments,
        )
        pages[page] = "\n\n".join([title, *paragraphs])
    return pages


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_and_non_article_content(layout):
    pages = generate_site(layout, 20)
    assert extract_site_articles(list(pages)) == list(pages.values())


def test_duplicate_and_near_duplicate_pages_are_not_treated_as_boilerplate():
    ((page, article),) = generate_site("semantic", 1).items()
    versions = [page.replace("<nav>", f"<nav>{i}") for i in range(9)]
    assert extract_site_articles([page]) == [article]
    assert extract_site_articles([page, page, *versions]) == [article] * 11


@pytest.mark.parametrize(
    ("page", "article"),
    [
        (
            "<p>a&amp;b &lt;i&gt;&#233;\n\t c<br>d<b>e</b> </p><P>1 < 2",
            "a&b <i>é c de\n\n1 < 2",
        ),
        (
            "<title>t</title><style>p{}</style><!-- <p>x --><p title='a>b'>kept<script>x",
            "kept",
        ),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><td>d</table></article>",
            "a\n\nb\n\nc\n\nd",
        ),
        ("<article><p>same<p>same<p hidden>no</p></div></article>", "same\n\nsame"),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>end</footer>",
            "",
        ),
        ("<article><p>a</p><div><h3>2 Comments</h3><p>b<p>c</div></article>", "a"),
        ("<article><p>a<h2>Comments</h2><p>b</article>", "a\n\nComments\n\nb"),
        (
            "<article><p>our story</p><div>Sponsored<p>x</div><p>goes on",
            "our story\n\ngoes on",
        ),
        ("just text", "just text"),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_extracts_article_from_single_page(page, article):
    assert extract_site_articles([page]) == [article]


def test_splits_hosts_into_cohorts_and_preserves_edge_case_rows(spark):
    pages = generate_site("unmarked blocks", 120)
    cases = [
        (f"HTTPS://user@A.example:80/{n}", *page)
        for n, page in enumerate(pages.items())
    ]
    cases += [
        (f"//b.example?{n}", *page)
        for n, page in enumerate(generate_site("tables", 9).items())
    ]
    cases += [(None, None, ""), ("junk", "", "")]
    cases.append((None, "<p>é" * 50_000, "\n\n".join("é" * 50_000)))
    cases = [(i or None, *case) for i, case in enumerate(cases)]
    cases.append(cases[1])
    schema = "page_id long, url string, html string"
    pages_df = with_clashing_columns(
        spark.createDataFrame([case[:3] for case in cases], schema)
    )
    actual = extract_articles(pages_df, cohort_bytes=1 << 20)
    assert_same_rows(actual, [(key, url, article) for key, url, _, article in cases])
    assert rows(extract_articles(pages_df.limit(0))) == []


def assert_extracts_articles(spark, pages_by_host):
    """Assert that the expected articles are extracted, given (HTML, article) pairs for each host."""
    cases = [
        (f"//{n}.example/", *page)
        for n, pages in enumerate(pages_by_host)
        for page in pages
    ]
    records = [(key, url, page) for key, (url, page, _) in enumerate(cases)]
    pages_df = spark.createDataFrame(records, "page_id long, url string, html string")
    expected = [(key, url, article) for key, (url, _, article) in enumerate(cases)]
    assert_same_rows(extract_articles(pages_df), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_detects_separate_template_for_rare_layout(layout):
    pages = generate_site("unmarked blocks", 90, seed=3) | generate_site(layout, 10)
    assert extract_site_articles(list(pages)) == list(pages.values())


def test_detects_templates_for_common_and_rare_layouts_on_large_host(spark):
    pages = (
        generate_site("unmarked blocks", 1_800)
        | generate_site("site name as h1", 200, 1)
        | generate_site("tables", 6, 2)
    )
    assert_extracts_articles(spark, [pages.items()])


def test_detects_templates_for_large_pages(spark):
    def pad_page(page, size):
        return f"<script>{'x' * size}</script>{page[0]}", page[1]

    pages = list(generate_site("site name as h1", 12).items())
    large_pages = [pad_page(page, 2 << 20) for page in pages]
    assert_extracts_articles(
        spark, [large_pages, [pad_page(pages[0], 40 << 20), *pages[1:]]]
    )


def test_page_duplicated_under_many_keys_does_not_split_cohort(spark):
    pages = list(generate_site("site name as h1", 12).items())
    assert_extracts_articles(spark, [pages + pages[:1] * 3_000])


def test_preserves_text_of_near_duplicate_pages_with_article_specific_markup():
    pages = generate_site("unmarked blocks", 60)
    page, article = pages.popitem()
    page = page.replace("</h1>", "</h1><table><tr><td>A figure</table>")
    article = article.replace("\n\n", "\n\nA figure\n\n", 1)
    pages |= {f"{page}<!-- {i} -->": article for i in range(9)}
    assert extract_site_articles(list(pages)) == list(pages.values())


def test_page_articles_query_returns_article_element_text(spark, typical):
    def extract_reference_text(page):
        blocks = re.search("(?s)<article>(.*)</article>", page)[1].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = rows(read_table(spark, typical, "pages"))
    expected = [
        (key, url, extract_reference_text(page), len(extract_reference_text(page)))
        for key, url, page in pages
    ]
    assert_same_rows(page_articles(spark, typical), expected)
