"""Test main-text extraction from articles embedded in site templates. All sites and pages are synthetic."""

import random
import string

import pytest

from ridetide.llm import corpus, queries
from ridetide.llm.page_templates import (
    infer_templates,
    extract_main_text,
    with_main_text,
)
from tests.comparing import values
from tests.llm import samples

# This template has no semantic class names, so boilerplate can only be detected by comparing its pages.
UNLABELLED_TEMPLATE = """<html><body><div class="a1"><a href="/">Home</a> <a href="/x">{teaser}</a></div>
<div class="b"><p>We store small files on your device, and by reading on you agree to all of that and to more.</p></div>
<div class="c" id="item-{n}"><h1>{title}</h1><div class="k">Print this page</div>{body}<p>Thanks for reading.</p></div>
<div class="d"><p>{teaser}</p></div>
<div class="e"><div class="f"><p>{teaser}</p></div><div class="f">First!</div></div>"""

LABELLED_TEMPLATE = """<!DOCTYPE html><title>{title}</title><script>var end = "</p>";</script><header><h1>Site</h1></header>
<main class="has-sidebar"><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{teaser}</div>
<section id="comments"><article><p>{teaser}</p></article></section></article><aside>{teaser}</aside></main>
<form><label>Name</label></form><footer>{teaser}</footer>"""


def make_site(template: str, host: str, n_pages: int) -> list[tuple[str, str, str]]:
    """Generate a (URL, HTML, article text) tuple per page. The first article is shorter than its teaser."""
    rng, pages = random.Random(host), []
    for i in range(n_pages):
        title, *paragraphs = (
            samples.prose(rng, n_words)
            for n_words in ([4, 60, 90, 70][: 2 + i % 3] if i else [2, 3])
        )
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        html = template.format(
            n=i, title=title, body=body, teaser=samples.prose(rng, 25)
        )
        pages.append(
            (
                f"https://{host}:8080/{i}?from=//x",
                html,
                " ".join(" ".join([title, *paragraphs]).split()),
            )
        )
    return pages


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        (
            "plain\n text &amp;amp; &#233;&nbsp;&lt;p&gt; 1 < 2",
            "plain text &amp; é <p> 1 < 2",
        ),
        (
            "<P>un<B>bro</B>ken<br>line<p><i>unclosed<ul><li>a<li>b</ul></span>end",
            "unbroken line unclosed a b end",
        ),
        (
            '<p title="a > b <!--">kept<!-- <p>not</p> --><style>p{}</style><i hidden>no<i>ne</i></i>.',
            "kept.",
        ),
        (
            "<div><h1>Title</h1><div><p>The long body.</p></div></div><div>Aside</div>",
            "Title The long body.",
        ),
        (
            "<div><section><p>One</section><section><p>Two</section></div><div><a href=/>A long link</a>",
            "One Two",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><p><a href=/>link</a></article>",
            "a b c link",
        ),
        ("<nav>only a menu</nav><script>never closed <p>", ""),
        (
            '<pre>x = 1 <span class="hljs-comment"># one</span><i hidden>Copy</i></pre>',
            "x = 1 # one",
        ),
        (
            '<p>Use <code><b class="token comment">//</b></code><b class="comment-count">3</b>.',
            "Use //.",
        ),
        (
            '<form><div class="menu">Home page</div><div><h1>Title</h1><p>Body<button>Go</button></form>',
            "Title Body",
        ),
        (
            '<div class="content-sidebar"><main><h2>Title</h2><p>Body</main><div class="sidebar">More',
            "Title Body",
        ),
        ("<form><h1>Sign in</h1></form><main>Body</main>", "Body"),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000};",
            "\ufffdA\ufffd",
            id="long references",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>text" + "<a b='" * 20_000, "text", id="unclosed"),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert extract_main_text(html, {}) == text


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, 0])
def test_removes_template_boilerplate_per_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    pages = (
        make_site(UNLABELLED_TEMPLATE, "a.example", 30)
        + make_site(LABELLED_TEMPLATE, "b.example", 9)
        + make_site(LABELLED_TEMPLATE, "c.example", 1)
    )
    assert all(
        extract_main_text(html, {}) != article for _, html, article in pages[:30]
    )
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = samples.with_conflicting_columns(
        samples.table(spark, "pages", rows), "text", "host"
    )
    extracted_df = with_main_text(pages_df, infer_templates(pages_df))
    assert values(extracted_df, "page_id", "text", "host") == [
        (page_id, page[2], "mine") for page_id, page in enumerate(pages)
    ]


def find_mismatched_pages(spark, pages: list[tuple[str, str, str]]) -> list[int]:
    pages_df = samples.table(
        spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    actual = values(
        with_main_text(pages_df, infer_templates(pages_df)), "page_id", "text"
    )
    assert len(actual) == len(pages)
    return [page_id for page_id, text in actual if text != pages[page_id][2]]


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, 0])
def test_infers_templates_for_rare_layouts_within_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    pages = make_site(UNLABELLED_TEMPLATE, "a.example", 30) + make_site(
        LABELLED_TEMPLATE, "a.example", 700
    )
    for letter in string.ascii_lowercase:
        pages += make_site(
            UNLABELLED_TEMPLATE.replace('class="', f'class="x{letter}'),
            "many.example",
            6,
        )
    assert find_mismatched_pages(spark, [*pages, pages[0], (None, None, "")]) == []


def test_preserves_element_unique_to_versions_of_one_article(spark):
    pages = make_site(LABELLED_TEMPLATE, "a.example", 200)
    article = " ".join(samples.prose(random.Random(1), 80).split())
    for version in range(5):
        body = (
            f"<p>{article}</p><blockquote>A quote.</blockquote><p>Update {version}.</p>"
        )
        html = LABELLED_TEMPLATE.format(title="News", body=body, teaser=version)
        pages.append(
            (
                f"http://a.example/news/{version}",
                html,
                f"News {article} A quote. Update {version}.",
            )
        )
    assert find_mismatched_pages(spark, pages) == []


def test_preserves_text_of_duplicate_versioned_and_edge_case_pages(spark, tmp_path):
    article, long_article = (
        " ".join(samples.prose(random.Random(n), n).split()) for n in (80, 200_000)
    )

    def make_page(host: str, index: int, *paragraphs: str) -> tuple:
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        return (
            f"http://{host}/{index}",
            LABELLED_TEMPLATE.format(title="News", body=body, teaser=index),
            " ".join(["News", *paragraphs]),
        )

    pages = [
        *(make_page("copies.example", i, article) for i in range(8)),
        *(make_page("versions.example", i, article, f"Update {i}.") for i in range(8)),
        make_page("long.example", 1, long_article),
        (None, "<p>No address 😀", "No address 😀"),
        ("not a url", None, ""),
    ]
    rows = [*enumerate(pages), (None, pages[0]), (0, pages[0])]
    data_dir = samples.write_corpus(
        tmp_path, pages=[(page_id, *page) for page_id, page in rows]
    )
    actual = queries.page_articles(spark, data_dir).collect()
    assert list(map(tuple, actual)) == [
        (page_id, url, text, len(text)) for page_id, (url, _, text) in rows
    ]
