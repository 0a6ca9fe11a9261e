import pytest

from kasztel.llm.main_text import main_text, with_main_text

# Pages made up for the tests.
ARTICLE = "<h1>The  title</h1><p>First &amp; longest\nparagraph of the <b>article</b>, with enough words to be dense.<p>Second one<br>with a break &lt;here&gt;."
EXPECTED = "The title\n\nFirst & longest paragraph of the article, with enough words to be dense.\n\nSecond one with a break <here>."


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>t</title><script>var x='</p><p>no';</script></head><body><nav><a href=/>Home</a></nav><article>{ARTICLE}</article><footer>f</footer>",
        f"<body><div class='main-menu'><a href=1>one</a></div><div id=page><div class=text>{ARTICLE}</div><div class='side sidebar'>side</div></div><div id=comments><p>A reader wrote a long and dense comment here, longer than all else on this page, again and again and again.</div>",
        f"<BODY><header>Site</header><main>{ARTICLE}<form><input value='x'><p>Subscribe</p></form><aside>ad</aside></main><div style='display:none'>hidden</div>",
        f"<div class=cookie-notice>We use cookies</div><section>{ARTICLE}</section><!-- <p>no</p> --><div role=contentinfo>c</div>",
    ],
)
def test_finds_the_article_alone(page):
    assert main_text(page) == EXPECTED


@pytest.mark.parametrize("article", [f"<article>{ARTICLE}</article>", f"<div class=text>{ARTICLE}</div>"])
@pytest.mark.parametrize("wrapper", ["<div class='page has-sidebar'>", "<div id=no-sidebar><div class='with-comments'>", "<form method=post action=page.aspx><div>"])
def test_marked_elements_around_the_article_stay(wrapper, article):
    comments = "<div id=comments class=comments-area><p>" + "A reader wrote more than the article has. " * 20 + "</div>"
    assert main_text(f"<body>{wrapper}<nav><a href=/>Home</a></nav>{article}<div class=sidebar>side</div>{comments}</div></form>") == EXPECTED


def test_text_over_two_articles_is_whole():
    parts = ["".join(f"<p>Paragraph {k} of part {part} has enough words to be as dense as the others.</p>" for k in range(4)) for part in (1, 2)]
    text = main_text(f"<body><nav><a href=/>Home</a></nav><div><article>{parts[0]}</article><article>{parts[1]}</article></div><footer>f</footer>")
    assert text.count("Paragraph") == 8


@pytest.mark.parametrize(("page", "text"), [(None, ""), ("", ""), ("plain &copy; text", "plain © text"), ("<p>", ""), ("a < b", "a < b"), ("<p>x</b></i></p></div>y", "x\n\ny"), ("<script>only", "")])
def test_broken_and_empty_pages(page, text):
    assert main_text(page) == text


def test_stray_quotes_in_tags():
    assert main_text("<p title=it's>Hello, you don't stop here.</p>") == "Hello, you don't stop here."
    assert main_text("<p title=it's>Hello.</p>") == "Hello."
    assert main_text("<p title='a > b' class = \"c > d\">Hello.</p>") == "Hello."
    assert main_text("<p " + "a='b' " * 5000) is not None


@pytest.mark.parametrize("mark", ["class=related-work", "id='market-share'"])
def test_sections_named_for_a_topic_stay(mark):
    section = "<p>What others found before is told here at some length, in words and not in links.</p>" * 2
    found = main_text(f"<article>{ARTICLE}<section {mark}>{section}</section><div class=related-posts><a href=/>Another story with a long title</a></div></article>")
    assert found.count("What others") == 2 and "Another" not in found


@pytest.mark.parametrize("page", ["<div>{head}{body}{links}</div>", "<div>{head}{links}{body}</div>", "{head}<div>{links}<div>{body}</div></div>"])
def test_heading_and_lead_beside_a_list_of_links(page):
    head = "<h2>Title</h2><p>The lead says briefly, in one line, what the article is about.</p>"
    body = "".join(f"<p>Paragraph {k} of the article has a good number of words, so it is dense.</p>" for k in range(6))
    links = "<ul>" + "".join(f"<li><a href=/{k}>Some linked headline</a></li>" for k in range(12)) + "</ul>"
    found = main_text("<body>" + page.format(head=head, body=f"<div>{body}</div>", links=links)).split("\n\n")
    assert found[0] == "Title" and found[1].startswith("The lead") and len(found) == 8


def test_deep_and_long_pages():
    assert main_text("<div>" * 30_000 + "deep") == "deep"
    assert main_text("<b>" * 30_000 + "deep") == "deep"
    assert len(main_text("<p>word " * 50_000)) == 6 * 50_000 - 2


def test_one_row_for_each_page(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{ARTICLE}", "x"), (2, None, None, "x"), (2, "v", "<p>é", "x")], "page_id long, url string, html string, text string")
    rows = with_main_text(pages).collect()
    assert [(r.page_id, r.url, r.n_chars) for r in rows] == [(1, "u", len(EXPECTED)), (2, None, 0), (2, "v", 1)]
    assert with_main_text(pages.limit(0)).collect() == []
