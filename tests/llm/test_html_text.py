import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthline.llm.html_text import extract_text, render
from tests.llm.corpus import (
    colliding_columns_preserved,
    records,
    table,
    with_colliding_columns,
)

LAYOUTS = {
    "blocks": (
        "<h1>A</h1><p>b <b>c</b>d<div>e</div><div>f</div>g",
        "A\n\nb cd\n\ne\nf\ng",
    ),
    "spaces": ("<p> a \n\t b <i> c </i> d&nbsp;&nbsp;e </p>", "a b c d\xa0\xa0e"),
    "breaks": ("a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "entities": ("&lt;p&gt; &amp; &copy; &#x41; 1 < 2", "<p> & © A 1 < 2"),
    "overlong entity": (f"a&#{'9' * 5_000};b", "a\N{REPLACEMENT CHARACTER}b"),
    "preformatted": ("x<pre>\n a  b\n\n\n  c\n</pre>y", "x\n\n a  b\n\n\n  c\n\ny"),
    "scripts": (
        '<style>p{}</style><script>t="</p>"</script><!-- <p>x -->a<![if x]>b',
        "ab",
    ),
    "hidden": (
        'a<p hidden>b<p style="color:red; DISPLAY: none">c<p>d<dialog>e',
        "a\n\nd",
    ),
    "visibility": (
        '<p style="visibility:hidden">a<b style="visibility:visible">b</b>c',
        "b",
    ),
    "display": (
        '<div style="display:inline">a</div>b<i style="display:block">c</i>',
        "ab\nc",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "select": ("<select><option>a<option selected>b</select>", "b"),
    "bullets": (
        "<ul><li>a<li>b<br>c<ul><li>d</ul><li>e</ul>f",
        "* a\n* b\n  c\n  * d\n* e\n\nf",
    ),
    "numbers": (
        "<ol start=9><li>a<li><p>b<p>c<li value=3>d</ol>",
        "9. a\n10. b\n\n    c\n3. d",
    ),
    "reversed": ("<ol reversed><li>a<li hidden>b<li>c</ol>", "2. a\n1. c"),
    "definitions": ("<dl><dt hidden>a<dd>b<dt>c</dl>", "b\nc"),
    "table": (
        "<table><caption>Stock<tr><th>Item<th>N<tbody><tr><td>Apples<td>3<tr><td><td>12</table>",
        "Stock\nItem    N\nApples  3\n        12",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<br>e<td>f</table>",
        "a  wide cell  b\n   c  d       f\n      e",
    ),
    "wide letters": (
        "<table><tr><td>東京<td>1<tr><td>Rome<td>2</table>",
        "東京  1\nRome  2",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<tr><td>c</table><td>d</table>",
        "a  b  d\n   c",
    ),
    "astray": (
        "<table><tr><td>a</td>b<td hidden>c<td>d</tr><tr hidden><td>e</table>",
        "b\na  d",
    ),
    "stray tags": ("a</div></td><td>b</p>c", "ab\n\nc"),
    "cut off": ("<p>a<p>b <a href='x", "a\n\nb"),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layout(name):
    html, expected = LAYOUTS[name]
    assert render(html)[1] == expected


TAGS = "p div b a ul ol li table tbody caption tr td th pre h1 h2 dl dd br".split()


@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"{tag} w{n} " for n, tag in enumerate(tags))
    words = [word for word in render(html)[1].split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{n}" for n in range(len(tags)))


@pytest.mark.parametrize("opening", ["<div>", "<ul><li>", "<table><td>"])
def test_deep_nesting_preserves_text_and_strips_scripts(opening):
    text = render(f"{opening}x " * 2_000 + "<script>y</script>")[1]
    assert text.count("x") == 2_000 and "y" not in text


@pytest.mark.parametrize("fragment", ["<a ", "<!--", "</", "<a b='", "<script>"])
def test_repeated_unterminated_markup_is_not_rendered(fragment):
    assert render("text" + fragment * 200_000)[1] == "text"


def test_oversized_cell_does_not_pad_other_rows():
    html = "<table><tr><td>" + "x" * 50_000 + "<td>y" + "<tr><td>a<td>b" * 500
    assert 50_000 < len(render(html)[1]) < 100_000


def test_edge_case_rows(spark):
    page = "<title> A &amp;\nB </title><p>text"
    rows = [
        (None, page),
        (1, None),
        (2, ""),
        (3, page),
        (3, page),
        (4, "<p>word" * 50_000),
    ]
    pages = with_colliding_columns(table(spark, rows, "page_id long, html string"))
    result = records(extract_text(pages.withColumn("text", F.lit(1))), "page_id")
    expected_page = ("A & B", "text")
    expected_long_page = (None, "\n\n".join(["word"] * 50_000))
    expected = [
        expected_page,
        (None, None),
        (None, ""),
        expected_page,
        expected_page,
        expected_long_page,
    ]
    assert [(row["title"], row["text"]) for row in result] == expected
    assert colliding_columns_preserved(result)
    assert records(extract_text(pages.limit(0)), "page_id") == []
