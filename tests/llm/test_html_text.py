import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import jobs
from gleanery.llm.html_text import (
    content_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.llm.support import generate_text, read_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df

# The pages and their reader comments are synthetic.
BLOCKS = ["A title", generate_text(1, 90), "Short.", generate_text(2, 60), "The end."]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(*BLOCKS)
MENU = "<ul>" + "<li><a href='/x'>Section name</a></li>" * 6 + "</ul>"
COMMENT_TEXT = generate_text(3, 25)
COMMENTS = f"<div><a href='/u'>reader</a><div><p>{COMMENT_TEXT}</p></div></div>" * 4

LAYOUTS = {
    "semantic": f"""<header><h2>Site</h2><nav>{MENU}</nav></header><main><article>{ARTICLE}
        <section id="comments">{COMMENTS}</section></article><aside><p>{generate_text(4, 300)}</p></aside>
        </main><form><label>Mail</label><input></form><footer>{COMMENT_TEXT}</footer>""",
    "named": f"""<div class="page has-sidebar"><div class="cookieBanner">{COMMENT_TEXT}</div>
        <div id="content">{ARTICLE.replace("<p>Short", "<div class='ad'>Buy</div><p>Short")}</div>
        <div class="comment-list"><p>{generate_text(5, 500)}</p></div></div>""",
    "unnamed": f"""<div>{MENU}</div><div>{COMMENT_TEXT}</div><div><div>{ARTICLE}</div>
        <div>{COMMENTS}</div></div><div>{MENU}{COMMENT_TEXT}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td colspan=2>{COMMENT_TEXT}</table>",
    "flat": f"<div>{MENU}</div>{ARTICLE}<div>All rights reserved.</div>",
    "one form": f"<form><div>{MENU}</div><div>{ARTICLE}</div></form>",
    "own header": "<article>"
    + ARTICLE.replace("<h1>", "<header><h1>").replace(
        "</h1>", "</h1>By somebody</header>"
    ),
    "teasers": f"<div>{ARTICLE}</div><div>{f'<article><p>{COMMENT_TEXT}</p></article>' * 3}</div>",
    "long comments": f"<div>{ARTICLE}</div><div>{f'<p>{generate_text(6, 100)}</p>' * 4}</div>",
    "no paragraphs": f"<div>{MENU}</div><div>{re.sub(r'(p|h1)>', 'div>', ARTICLE)}</div>{COMMENT_TEXT}",
    "title above": ARTICLE.replace("</h1>", "</h1><div>") + f"</div><div>{MENU}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>T</title><style>p{}</style><script>x = '<p>no</p>'</script></head>"
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}").split(
            "\n"
        )
        == BLOCKS
    )


# In these layouts {0} is the title, {1} to {4} are paragraphs, and {text} is all four.
SPLIT_LAYOUTS = {
    "closing table": "<div><h1>{0}</h1>{1}{2}{3}<table><tr><td>The end.</table></div>",
    "lead and body": "<div><h1>{0}</h1><div class=lead>{1}</div><div>{2}{3}{4}</div></div>",
    "unnamed footer": "<div><h1>{0}</h1><div>{text}</div><div>All rights reserved.</div></div>",
    "bare lead": "<main><h1>{0}</h1>{1}<div class=text>{2}{3}{4}</div></main>",
    "chapters": "<main><h1>{0}</h1><section id=a>{1}{2}</section><section id=b>{3}{4}</section>",
    "cut by an advert": "<div><h1>{0}</h1><div>{1}{2}</div><p class=ad>Buy<div>{3}{4}</div></div>",
    "short last part": "<div><h1>{0}</h1><div class=a>{1}{2}{3}</div><div class=a>{4}</div></div>",
    "two headers": "<header><h1>Site</h1></header><div><header><h1>{0}</h1></header>{text}</div>",
    "second-level title": "<article><header><h2>{0}</h2></header><div>{text}</div></article>",
    "title outside the text": "<div class=post><h2>{0}</h2><div class=entry>{text}</div></div>",
    "name of the site": "<div><h1><a href=/>Site</a></h1></div><div><h2>{0}</h2>{text}</div>",
    "misleading class": "<article class=comments-open><h1>{0}</h1>{text}</article><footer>{long}",
    "misleading wrapper": """<div class=content-sidebar><main><h1>{0}</h1>{text}</main></div>
        <div class=comments>{long}</div>""",
    "headed comments": "<article><h1>{0}</h1>{text}<section><h3>4 Comments</h3>{comments}",
    "further reading": "<article><h1>{0}</h1>{text}<div><h3>More to read</h3>{menu}</div>",
    "comments as articles": "<article><h1>{0}</h1>{text}</article><article>{long}</article>",
    "main by role": "<div>{long}{long}</div><div>{menu}</div><div role=main><h1>{0}</h1>{text}",
}


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_all_article_blocks_without_boilerplate(layout):
    paragraphs = [f"<p>{block}</p>" for block in BLOCKS[1:]]
    boilerplate = {
        "long": f"<p>{generate_text(7, 500)}</p>",
        "menu": MENU,
        "comments": COMMENTS,
    }
    body = SPLIT_LAYOUTS[layout].format(
        BLOCKS[0], *paragraphs, text="".join(paragraphs), **boilerplate
    )
    assert (
        extract_page_text(f"<title>{BLOCKS[0]} - Site</title><body>{body}").split("\n")
        == BLOCKS
    )


def test_corpus_page_texts_match_article_elements(spark, corpus):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    texts = [
        (p["page_id"], p["url"], extract_article(p["html"]))
        for p in read_rows(corpus, "pages")
    ]
    expected = [(*row, len(row[-1])) for row in texts]
    assert_same_rows(collect_rows(jobs.page_texts(spark, str(corpus))), expected)


def test_extracts_most_articles_without_semantic_markup(corpus):
    pages = [page["html"] for page in read_rows(corpus, "pages")]
    plain_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    num_matches = sum(
        extract_page_text(page) == extract_page_text(plain)
        for page, plain in zip(pages, plain_pages)
    )
    assert num_matches / len(pages) > 0.95


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a &amp;\n\tb&nbsp;<b>c</b>d &#233;&lt;p&gt; </p>", "a & b cd é<p>"),
        (
            "<p>see <a href=x>this</a> for more<br>next<!-- no --></p>",
            "see this for more\nnext",
        ),
        ("no markup at all &amp", "no markup at all &"),
        ("<p>cut off</p><a href='", "cut off"),
        ("<p>seen<span hidden>unseen</span></p><script>never closed", "seen"),
        (f"<![odd[ x ]]><p>a&#{'9' * 5_000};b&#000000000065;", "a\ufffdbA"),
        (f"<nav>{MENU}</nav>", ""),
        ("<a name=top><p>after an open anchor", "after an open anchor"),
    ],
    ids=range(8),
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <? -- [ ] & # x ; ' = p div td a li h1".split())
    )
)
def test_malformed_html_never_raises(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_smoothing_preserves_sum_and_threshold_isolates_peak():
    smoothed = gaussian_smooth(np.array([0.0, 0, 0, 0, 0, 90, 0, 0, 0, 0, 0]), 1.0)
    assert smoothed.sum() == pytest.approx(90, rel=0.01)
    assert np.flatnonzero(smoothed >= content_threshold(smoothed)).tolist() == [4, 5, 6]


def test_handles_null_large_and_duplicate_pages_and_column_name_collisions(spark):
    nested_html = "<div>" * 20_000 + "<p><b>A paragraph.</p>" * 20_000
    tied_blocks = "<div><p>one</p><p>two</p></div><hr><div><p>six</p><p>ten</p></div>"
    pages = [None, "", nested_html, "<p>same", "<p>same", f"<br><br><br>{tied_blocks}"]
    expected = [
        "",
        "",
        "\n".join(["A paragraph."] * 20_000),
        "same",
        "same",
        "one\ntwo",
    ]
    df = create_df(
        spark, "page_id int, html string, text int", [(None, page, 1) for page in pages]
    )
    assert collect_rows(extract_main_text(df).drop("html")) == [
        (None, text) for text in expected
    ]
    assert collect_rows(extract_main_text(df.limit(0))) == []
