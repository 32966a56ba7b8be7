import html
import re

import pytest

from tests.build import make_df
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns
from volute.llm import site_styles
from volute.llm.dom import Page
from volute.llm.queries import page_texts, read_table
from volute.llm.site_styles import extract_main_text

# Synthetic page templates. The first uses semantic markup; in the others, boilerplate is detectable only by repetition.
SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>{title}</title><script>if (a<b) write("</p>")</script></head><body>
<div class="page has-sidebar"><header><h1>The site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookieNotice">We use cookies {other}</div><main><article><header><h1>{title}</h1></header>{body}
<div class="ad-slot">{other}</div><form><label>Mail {other}</label><button>Send</button></form></article>
<section id="comments"><article><p>{other} {other}</p></article></section></main>
<aside>{other}</aside><footer>&copy; {number}</footer></div></body></html>"""
PLAIN_DIV_TEMPLATE = """<div>Home | About | Contact us</div><div><h1>{title}</h1>{body}<div>Tell a friend about this</div></div>
<div>{advert}</div><div><p>{legal}</p></div>"""
TABLE_TEMPLATE = """<table><tr><td>The site<tr><td class=x1><ul><li><a href=/{number}>{other}</a></ul>
<td class=q7><h1>{title}</h1>{body}<td class=z>{advert}</table>
<div class=k><div><p>Reader {number} agrees.</div></div>"""
NESTED_TEMPLATE = """<div class=w><div class=t><h1>{title}</h1></div><div class=b>{body}<div class=q>{advert}</div></div>
<div class=r><h3>Opinions</h3><div class=u><p>{other}</div><div class=u><p>Reader {number} agrees.</div></div></div>"""


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id="bigint", url="string", html="string")


def generate_site_pages(host, template, n_pages):
    """Generate ``(page_id, url, html, article)`` rows for one host."""
    rows = []
    for page_id in range(n_pages):
        title, *lines = (
            generate_text(100 * page_id + line, 5 if line == 0 else 25)
            for line in range(2 + page_id % 4)
        )
        page_html = template.format(
            title=title,
            body="".join(f"<p>{line}</p>" for line in lines),
            number=page_id,
            other=generate_text(-page_id - 7, 30),
            advert=generate_text(7_001 + page_id % 3, 12),
            legal=generate_text(7_777, 150),
        )
        rows.append(
            (
                page_id,
                f"https://{host}/{page_id}?from=x",
                page_html,
                "\n".join([title, *lines]),
            )
        )
    return rows


def assert_articles(spark, rows, **options):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [row[:3] for row in rows]),
        "host",
        "text",
        "layout",
        "kept",
    )
    assert_rows(
        extract_main_text(pages_df, **options), [(*row[:2], row[3]) for row in rows]
    )


def test_style_tree_extracts_article_without_semantic_markup(spark, monkeypatch):
    monkeypatch.setattr(site_styles, "MAX_BROADCAST_KEYS", 0)
    templates = {
        "a.example.com": PLAIN_DIV_TEMPLATE,
        "b.example.com": TABLE_TEMPLATE,
        "c.example.com": NESTED_TEMPLATE,
    }
    rows = [
        row
        for host, template in templates.items()
        for row in generate_site_pages(host, template, 12)
    ]
    assert_articles(spark, rows + rows[:1] * 30, trust_markup=False)


def test_semantic_markup_handles_comment_sections_and_single_page_hosts(spark):
    assert_articles(
        spark,
        generate_site_pages("a.example.com", SEMANTIC_TEMPLATE, 9)
        + generate_site_pages("b.example.com", SEMANTIC_TEMPLATE, 1),
    )


def test_block_shared_by_few_pages_is_not_treated_as_boilerplate(spark):
    rows = generate_site_pages("a.example.com", SEMANTIC_TEMPLATE, 60)
    for i, (page_id, url, page_html, article) in enumerate(rows[:5]):
        html_with_quote = page_html.replace(
            '<div class="ad-slot">',
            '<blockquote><p>Quoted</blockquote><div class="ad-slot">',
        )
        rows[i] = page_id, url, html_with_quote, f"{article}\nQuoted"
    assert_articles(spark, rows)


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None, None, ""),
        (2, "", "", ""),
        (3, "http://a.example.com", "<nav>Only a menu</nav>", ""),
        *[(4, "http://b.example.com", f"<p>{long_text}", long_text)] * 2,
        (5, "http://c.example.com", "<div>" * 5_000 + "deep", "deep"),
        (
            6,
            "http://d.example.com",
            "<div class=a>tie one</div><div class=b>tie two</div>",
            "tie one",
        ),
        (None, "not an address", "Plain 1 < 2 &amp; text", "Plain 1 < 2 & text"),
    ]
    assert_articles(spark, rows)
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a \n <B>b</b>c<p>d<br>e</div>", ["a bc", "d", "e"]),
        (
            "<p title='a > b'>&lt;i&gt; &#233;&#xe9;&amp;amp;<!-- <p>no -->!",
            ["<i> éé&amp;!"],
        ),
        ("<p>a<span hidden><span>b</span>c</span>d<svg/>e<svg><text>f</svg>", ["ade"]),
        (
            "<div style='display: none'><p>a</div><ul><li>b<li>c</ul>d<style>p{}",
            ["b", "c", "d"],
        ),
        ("a<p class='open", ["a"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [text for _, text in Page(markup).blocks] == blocks


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page_html in to_tuples(read_table(spark, sample_dir, "pages")):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)
