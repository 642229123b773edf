import time

from loanpool.llm.pages import main_text, with_main_text

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1><nav><a href=x>Home</a></nav></header><div class="cookie-notice">We use cookies on this site to make it better for all of us.</div>
<main><article><header><h1>The   title</h1></header><p>First <b>paragraph</b> &amp; more.<p>Short.</p><div class="share"><a href=x>Share this</a></div>
<ul><li>An item</li></ul></article><section id="comments"><p>A long comment of a reader who has much to say about all of this.</p></section></main>
<aside>Something else to read while you are here</aside><form>Your mail <input></form><footer>&copy; us</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "The title\nFirst paragraph & more.\nShort.\nAn item"


def test_article_in_a_wrapper_that_looks_like_an_aside():
    article = "<article><h1>Title</h1><p>The text of the article.</p></article>"
    text = "Title\nThe text of the article."
    for opened, closed in (("<form id=aspnetForm>", "</form>"), ('<div class="content-sidebar-wrap">', "</div>"),
                           ('<div class="layout sidebar-right"><div>', "</div></div>")):
        assert main_text(f"<body>{opened}<p>Search</p>{article}{closed}</body>") == text
        assert main_text(f"<body>{opened}{article.replace('article>', 'main>')}{closed}</body>").startswith("Title")
        for others in ('<div class="comments">', '<div id="related-posts">', "<aside>"):
            assert main_text(f"<body>{opened}{article}{others}<article><p>Not the text of this page.</p></article>") == text


def test_links_in_an_article_stay():
    assert main_text("<nav><a href=x>Home</a></nav><article><h1><a href=x>The linked title of it</a></h1><p>Some text.</p>"
                     "<ul><li><a href=y>First source</a></li><li>Second</li></ul></article>") == "The linked title of it\nSome text.\nFirst source\nSecond"


def test_page_without_an_article():
    long = "This paragraph tells at some length what the page is about, as paragraphs of a text do."
    body = f"<h1>A title</h1><p>{long}</p><p>He said no.</p><p>{long}</p>"
    text = f"A title\n{long}\nHe said no.\n{long}"
    menu = "<ul><li><a href=x>Home</a></li><li><a href=y>About us</a></li></ul>"
    for page in (menu + body + "<div>All rights</div>", f"<div id=page>{menu}<div>{body}</div></div>",
                 f'<div class="text-share-wrap"><div class="content">{body}</div></div>'):
        assert main_text(f"<body>{page}</body>") == text


def test_time_grows_with_the_length_of_the_page():
    for part in ("<a ", "<div>", "<script ", "<svg>", "<!", "<a \">'"):
        started = time.process_time()
        main_text("<p>Text</p>" + part * (1_000_000 // len(part)) + "</nav>" * 1_000)
        assert time.process_time() - started < 20, part


def test_damaged_pages():
    assert main_text(None) == main_text("") == main_text("<div><!-- never closed") == main_text("<script>x") == ""
    assert main_text("<article><p>One</div></span><p title='a>b'>Two &lt;three&gt; < four") == "One\nTwo <three> < four"
    assert main_text("<article>" + "<p>word" * 5000) == "\n".join(["word"] * 5000)


def test_silent_elements_take_no_text_after_them():
    for silent in ('<svg class="icon"/>', "<button>", "<select><option>", '<object data="x">', "<button-group></button-group>", "<select-menu>",
                   "<button>Buy</button>", "<svg><svg><text>a</text></svg><text>b</text></svg>", "<button><button>Buy</button>"):
        assert main_text(f"<article><p>One</p>{silent}<p>Two</p></article>") == "One\nTwo", silent
    assert main_text("<article><p>One</p><svg/><p>Two</p><svg><text>a</text></svg><p>Three</p></article>") == "One\nTwo\nThree"


def test_columns_and_empty_table(spark):
    pages = spark.createDataFrame([(1, PAGE), (1, PAGE), (None, None)], "page_id long, html string")
    assert [r["text"] == "" for r in with_main_text(pages).collect()] == [False, False, True]
    assert with_main_text(pages.limit(0)).count() == 0
