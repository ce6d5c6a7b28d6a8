import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.html_text import render, extract_visible_text
from playtally.llm.queries import page_texts
from playtally.operators.tables import create_metrics_table
from playtally.sources.tables import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_rows

# All HTML in this file, including the malformed pages, is synthetic test data.
LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  <b>bold</b>er<br>two<p>three<div>a</div><div>b</div>": "Title\n\none bolder\ntwo\n\nthree\n\na\nb",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li><p>e</ol><li></ul>end": "* a\n* b\n  9. c\n     d\n  10. e\n\nend",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "x<pre>\n a  b\n\n  c</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "<table><caption>T<tr><th>name<th align=right>n<tr><td>日本<td align=right>1000<tr><td>a<br>b<td>7</table>": (
        "T\nname     n\n日本  1000\na     7\nb"
    ),
    "<table><td rowspan=2>r<td>a<td>b<tr><td colspan=2>wide<tr><td>x<td>y<td>z</table>": "r  a  b\n   wide\nx  y  z",
    "<table>stray<tr><td><table><td>i<td>j<tr><td>k</table><td>o</table>": "stray\ni  j  o\nk",
    "<h1>a<h2>b</h1>c<span style='display: block'>d</span><div style=display:inline>e</div>f": "a\n\nb\n\nc\nd\nef",
    "&lt;b&gt; &amp &copy; &#x41;&nbsp;1 < 2 <a href='a>b' title=\"<i>\">z</a>": "<b> & © A 1 < 2 z",
    "a</p>b</div></td>c</br>d<td>e<i": "a\n\nbc\nde",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><title>t</title><script>var t='</p><b>'</script><!-- <p>c -->a<?pi?><!-- open": "a",
    "<p hidden>x<p>a<ul><li style='color:red; DISPLAY : none'>x<li>b</ul>": "a\n\n* b",
    "<div style=visibility:hidden>x<b style=visibility:visible>a</b>x</div>": "a",
    "<details><summary>a</summary>x</details><details open><summary>b</summary>c</details><dialog>x</dialog>": "a\nb\nc",
    "<template><table><td>x</template><noscript><p>x</noscript><svg><title/><desc>x</desc></svg>a": "a",
    "<input type=hidden value=x><input type=submit value=Go><select><option>a<option>b</select>": "Go\na\nb",
    "<b hidden><p>x</b></p>a": "a",
    "<style>.h, #i {display:none} b.h {display:inline} @media print {i {display:none}} p u {display:none}</style>"
    "<i class='k h'>x</i><i id=i>x</i><b class=h>a</b><i>b</i><u>c</u>": "abc",
}


@pytest.mark.parametrize("page, text", (LAYOUT_CASES | VISIBILITY_CASES).items())
def test_render_respects_layout_and_visibility(page, text):
    assert render(page) == text


TAGS = "p div b ul ol li table caption tbody tr td th pre br h1 dl dd blockquote button select option".split()


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
            + ["<td colspan=3 rowspan=2>"]
        )
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    text = render("".join(f"{tag} w{index} " for index, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<b><p>x</i>", "<td>x", "x<a b='", "x<", "x&#" + "9" * 50],
)
def test_output_size_is_bounded_for_deeply_nested_and_adversarial_html(unit):
    page = "<table>" + unit * 20_000 + "&#" + "9" * 5000
    assert 0 < len(render(page)) < 10 * len(page)


def test_handles_edge_cases_and_empty_input(spark):
    pages = create_metrics_table(
        spark,
        [(None, None), (1, ""), (1, "plain"), (1, "plain")],
        "page_id long, html string",
    )
    assert collect_rows(
        with_conflicting_columns(pages).select(extract_visible_text())
    ) == [("",), ("",), ("plain",), ("plain",)]
    assert pages.limit(0).select(extract_visible_text()).collect() == []


def test_page_texts_query_preserves_visible_characters(spark, crawl):
    html_by_page_id = {
        page.page_id: page.html for page in read_table(spark, crawl, "pages").collect()
    }
    for row in page_texts(spark, crawl).collect():
        stripped = re.sub(
            r"(?s)<head>.*</head>|<!--.*?-->|<[a-z/!][^>]*>",
            "",
            html_by_page_id.pop(row.page_id),
        )
        assert re.sub(r"[\s*]", "", row.text) == re.sub(
            r"[\s*]", "", html.unescape(stripped)
        )
    assert not html_by_page_id
