"""Main text of made-up pages with the usual surroundings of an article."""

from __future__ import annotations

from larder.llm.main_text import extract_main_text, main_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="widget">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies</div>
<article class="post"><h1>Title {0} &amp; more</h1><p><b>First&nbsp;para {0}.<br><p>Second
   para&#33;<div class="box">Read our other pages</div><div class='ad'>Buy</div><ul><li>One {0}<li>Two</ul><pre>a  b</pre>
<form>Name <input></form></article><section id="comments"><article class="comment"><p>Nice</p></article></section><footer>&copy;</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = [(i, f"https://a.example.com/{i}", PAGE.format(i), "x") for i in range(12)]
    rows += [(200 + i, "https://copies.example.com/", PAGE.format("same"), "") for i in range(20)]
    rows += [(100, "https://b.example.com/", "<div>Only <i>text</i> here", ""), (101, None, None, ""), (102, "odd", "", ""), (103, "https://b.example.com/x", "a < b &lt;c&gt; <p>d", "")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()}
    for i in range(12):
        assert got[i] == f"Title {i} & more\nFirst para {i}.\nSecond para!\nOne {i}\nTwo"
    assert got[200] == got[219] == "Title same & more\nFirst para same.\nSecond para!\nRead our other pages\nOne same\nTwo\na b"
    assert got[100] == "Only text here" and got[101] == "" and got[102] == "" and got[103] == "a < b <c>\nd"


def test_own_text_stays_where_other_pages_repeat_theirs(spark):
    # Made-up pages of one site: under the same path most repeat a list, three have one of their own.
    lists = {i: f"<li>Step {i}<li>Next {i}" if i < 3 else "<li>Read also<li>Our news" for i in range(100)}
    rows = [(i, "https://a.example.com/", f"<article><p>Text {i}</p><ul>{x}</ul></article>") for i, x in lists.items()]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Text {i}\nStep {i}\nNext {i}" if i < 3 else f"Text {i}" for i in range(100)}


def test_branch_stays_without_other_pages():
    assert "Read our other pages" in main_blocks(PAGE.format(1))


def test_text_beside_teasers_stays():
    # Made-up page with its text in a plain element and cards for other pages.
    text = "A long story of many words. " * 20
    cards = "<article><h3>Other page</h3><p>Its first words</p></article>" * 3
    assert text.strip() in main_blocks(f"<body><div>{text}</div>{cards}</body>")
    assert main_blocks(f"<body><div>Welcome</div><article>{text}</article></body>") == [text.strip()]


def test_names_cut_no_article():
    # Made-up pages whose layout or topic has the name of something that is usually cut.
    text = "A long story of many words."
    for outer, inner in [("content has-sidebar", "post"), ("site no-sidebar", ""), ("", "post category-cookies"), ("", "post tag-social"), ("widget", "post"), ("", "social")]:
        page = f"<div class='{outer}'><article class='{inner}'><p>{text}</p><div class='share-buttons'>Share</div></article></div>"
        assert main_blocks(f"<body>{page}<div class='site-footer'>Contact</div><div id='comments'><article>{text * 3}</article></div></body>") == [text]
    assert main_blocks(f"<body><div class='content has-sidebar'>{text}</div><div class='sidebar'><article>Other</article></div></body>") == [text]


def test_unclosed_elements_take_time_by_their_number(spark):
    # Made-up broken markup.
    page = "".join(f"<div>Part {i}" for i in range(20_000))
    got = extract_main_text(spark.createDataFrame([(1, "https://a.example.com/", page)], "page_id bigint, url string, html string")).first()["text"]
    assert got == "\n".join(f"Part {i}" for i in range(20_000))


def test_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
