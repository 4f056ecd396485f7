import random
import re
from html.parser import HTMLParser

import pytest

from eventmart.llm.html_text import extract_text, render_page
from eventmart.llm.queries import page_texts
from eventmart.operators.frames import from_rows
from tests.llm.corpora import sort_rows, read_sample_rows

# Synthetic HTML, much of it intentionally malformed.
LAYOUTS = {
    "<h1>Title</h1>one <b> two</b>three<p>four<p>five<div>six</div>seven": (
        "Title\n\none twothree\n\nfour\n\nfive\n\nsix\nseven"
    ),
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<ul><li>a<br>b<li>c<ol start=9><li>d<li>e</ol></ul>f": "- a\n  b\n- c\n  9. d\n  10. e\n\nf",
    "<ol reversed><li>a<li>b</ol><dl><dt>term<dd>meaning<dt>next</dl>": "2. a\n1. b\n\nterm\n  meaning\nnext",
    "<pre>\n  a  b\n\n c</pre>d   e": "  a  b\n\n c\n\nd e",
    "<table><th>Name<th>Qty<tr><td>Watermelon<td align=right>7</table>": "Name        Qty\nWatermelon    7",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide<tr><td>語<td>x<br>y<td>z": (
        "a   b  c\n    wide\n語  x  z\n    y"
    ),
    "<table>stray<tfoot><td>end<tbody><td><table><td>in<td>ner</table><td>b</table>": "stray\nin  ner  b\nend",
    "<head><title>t</title><script>'</p>'</script><p>shown<!-- <p>no --><template><p>no</template>": "shown",
    "a<span hidden>no</span><p style='Display: NONE'>no<p>b<i style=visibility:hidden>no<u style=visibility:visible>c": (
        "a\n\nbc"
    ),
    "<style>.ad,#x{display:none} @media print{p{display:none}}</style><p class='big ad'>no<p id=x>no<p>yes": "yes",
    "<details><summary>More</summary>no</details><details open>yes</details><dialog>no</dialog>": "More\nyes",
    "1 < 2 &amp; 3 &gt; 2 &copy &#x41;&nbsp;b <a title='>'>link</a> <img src=x": "1 < 2 & 3 > 2 © A\u00a0b link",
    "<td>no table</td></div></table> here<svg><path/><text> drawn</text></svg><!-- cut": "no table here drawn",
    "a<svg><title/><style/><path/></svg> b<script src=x />no</script> c<svg/><title/>no</title>": "a b c",
    "<style>p.ad,i#x{display:none} .ad{display:block}</style><p class=ad>no<div class=ad>a<i id=x>no</i></div>": "a",
    "<style>.a{display:none!important}</style><b class=a style=display:block>no</b>yes": "yes",
    "Find<input value='a &amp; b'><input type=submit value=Go><input type=hidden value=no>": "Find a & b Go",
}


@pytest.mark.parametrize("html", LAYOUTS)
def test_layout(html):
    assert render_page(html)[1] == LAYOUTS[html]


def test_svg_title_is_not_used_as_page_title():
    assert render_page("<svg><title>icon</title></svg><title>page</title>") == (
        "page",
        "",
    )


@pytest.mark.parametrize(
    "opening",
    ["<b>", "<div>", "<ul><li>", "<table><td>", "<p><i>", "<table><td colspan=999999>"],
)
def test_deep_nesting_keeps_all_text(opening):
    assert render_page(f"{opening}word " * 3000)[1].count("word") == 3000


def test_malformed_html_keeps_all_words():
    tags = "p div ul ol li table tr td th tbody caption b a h1 h2 pre br dl dd select option blockquote button".split()
    for seed in range(300):
        rng = random.Random(seed)
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{i} " for i in range(60)
        )
        assert sorted(re.findall(r"w\d+", render_page(html)[1])) == sorted(
            f"w{i}" for i in range(60)
        ), html


def test_extract_text_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> A\nB </title>"),
        (4, "x"),
        (4, "x"),
        (5, "&#" + "9" * 5000),
    ]
    rows += [(None, "<p>y" * 50_000)]
    pages = from_rows(spark, rows, "page_id bigint, html string").selectExpr(
        "*", "1 AS text", "2 AS title"
    )
    expected = [
        (1, None, None),
        (2, None, ""),
        (3, "A B", ""),
        (4, None, "x"),
        (4, None, "x"),
        (5, None, "\ufffd"),
    ]
    assert sort_rows(extract_text(pages).collect()) == sort_rows(
        [*expected, (None, None, "\n\n".join("y" * 50_000))]
    )
    assert extract_text(pages.filter("false")).collect() == []


class TextExtractor(HTMLParser):
    def __init__(self):
        super().__init__()
        self.text, self.skipping = "", False

    def handle_starttag(self, tag, attrs):
        self.skipping = tag in ("script", "style", "title")
        self.text += "-" * (tag == "li")

    def handle_endtag(self, tag):
        self.skipping = False

    def handle_data(self, data):
        self.text += "" if self.skipping else data


def test_sample_matches_stdlib_parser_ignoring_whitespace(spark, sample_dir):
    actual = dict(page_texts(spark, sample_dir).select("page_id", "text").collect())
    for page_id, html in read_sample_rows(sample_dir, "pages", "page_id", "html"):
        parser = TextExtractor()
        parser.feed(html)
        parser.close()
        assert "".join(actual[page_id].split()) == "".join(parser.text.split())
