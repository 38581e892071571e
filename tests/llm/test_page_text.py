import random
import time

from placeflow.llm.page_text import page_texts, visible_text


def test_blocks_lists_and_tables():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><h1>Head  line</h1><p>One <b>two</b>
    three<p>Next<br>line<div>block</div><ul><li>a<li>b <ol start=3><li>x</li><li>y</li></ol></ul>
    <table><caption>Cap</caption><tr><th>Name<th>N<tr><td>long name<td>1</table><pre>a  b
  c</pre><blockquote>said</blockquote>end"""
    assert visible_text(html) == """Head line

One two three

Next
line

block
- a
- b
  3. x
  4. y

Cap
Name       N
long name  1

a  b
  c

> said

end"""


def test_hidden_text_is_left_out():
    html = "a<script>x='</p>'</script><div hidden>b</div><p style='Display : none'>c</p><span style='visibility:hidden'>d</span><template>e</template><!-- f --> g"
    assert visible_text(html) == "a g"


def test_odd_pages():
    assert visible_text(None) == visible_text("") == visible_text("<p>") == ""
    assert visible_text("</p></div>x &amp; y &lt") == "x & y <"
    assert visible_text("<td>cell</td> after") == "cell after"
    assert visible_text("<div>" * 5000 + "deep") == "deep"
    assert visible_text("<table>loose<tr><td></td></tr></table>") == "loose"


def test_content_after_a_head_without_end_tag():
    assert visible_text("<html><head><meta charset=x><title>T</title><style>p{}</style>\n<p>one<p>two") == "one\n\ntwo"
    assert visible_text("<head><title>T</title>text <b>more</b>") == "text more"
    assert visible_text("<head><noscript><img src=x>y</noscript><script>z</script></head><body>text") == "text"


def test_rows_and_cells_with_tags_left_out_or_misplaced():
    assert visible_text("<table><tbody><td>a<td>b<tr><td>c<td>d</table>") == "a  b\nc  d"
    assert visible_text("<table><tr><form><td>a<td>b</form><tr><td>c</table>end") == "a  b\nc\n\nend"
    assert visible_text("<form><table><tr></form><td>a<td>b</table></form>") == "a  b"
    assert visible_text("<table><tr>loose <i>text</i><td>a<tbody>more<tr hidden>not this<tr><span><td>b</table>") == "loose\ntext\nmore\na\nb"
    assert visible_text("<table><tr><form>words</form><td>a</table>") == "words\na"


def test_all_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x", "y"), (1, "u", "<p>x", "y"), (2, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, page_texts(pages).collect()), key=str) == [(1, "u", "x"), (1, "u", "x"), (2, None, "")]
    assert page_texts(pages.limit(0)).count() == 0


def test_broken_numbers_and_declarations():
    assert visible_text('<ol start="--5"><li>a</ol>') == "1. a"
    assert visible_text(f"<ol start={'9' * 5000}><li>a</ol>") == "1. a"
    assert visible_text("<ol start=-2><li>a<li>b</ol>") == "-2. a\n-1. b"
    assert visible_text("a<![foo bar>b<![CDATA[c]]>d<![if x]>e") == "abde"


def test_depth_and_open_tags_cost_little():
    assert visible_text("<table><tr><td>" * 400 + "deep") == "deep"
    begin = time.process_time()
    assert visible_text("<p><button>" + "<div>" * 50_000 + "x") == "x"
    assert time.process_time() - begin < 5


def test_merged_cells_keep_their_neighbours_in_line():
    assert visible_text("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>") == "ab    c\n1  2  3"
    assert visible_text("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>") == "a  b\n   c\nd  e"
    assert visible_text("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>") == "a  b\n   c\nd"
    assert visible_text("<table><tr><td colspan=1000>long title<td>x<tr><td>1<td>2</table>") == "long title  x\n1  2"


def test_visible_text_in_hidden_elements():
    assert visible_text("<div style='visibility:hidden'>a<b style='visibility: visible'>b</b>c</div>") == "b"
    assert visible_text("<div style='backface-visibility:hidden'>a</div>") == "a"
    assert visible_text("<ul><li style='visibility:hidden'>a<li>b</ul>") == "- b"


def test_random_markup_never_fails():
    # Fragments made up for the test, put together at random.
    parts = ["<table>", "<tr>", "<td rowspan=3>", "<td colspan=x>", "</table>", "<li>", "<ol start=z>", "</ol>", "<p>", "<template>", "<!", "<![", "<!--", "-->",
             "]]>", "<a b='", ">", "&#x", "&#99999999999;", "<form>", "</form>", "<script>", "</script>", "<pre>", "word", " ", "\n", "<?", "</", "<tbody>", "<head>"]
    chosen = random.Random(5)
    for _ in range(2000):
        visible_text("".join(chosen.choices(parts, k=30)))
