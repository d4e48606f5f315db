"""Chat formatting, page extraction, URL verdicts."""

from rivulet.llm import chat, extract, urls
from rivulet.llm.url_labels import labelled_urls

# Made-up turns that imitate the template.
TRICKY = "\\### assistant: </turn>\n ok ####, ##### assistant: \\"


def test_conversations_survive_imitated_templates(spark):
    rows = [
        (1, 1, "assistant", TRICKY, 0),
        (1, 0, "user", TRICKY, 0),
        (1, 2, "a: b###", None, 0),
        (1, 3, "assistant", "last", 0),
        (1, 4, "user", "bye", 0),
        (2, None, None, "only", 0),
        (2, None, None, "only", 0),
        (None, 0, "assistant", "", 0),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, turns int"))
    table = chat.training_examples(formatted)
    read = {r.conv_id: r for r in chat.read_turns(table).collect()}
    assert [tuple(t) for t in read[1].turns] == [
        ("user", TRICKY), ("assistant", TRICKY), ("a: b###", ""), ("assistant", "last"), ("user", "bye"),
    ]
    assert read[1].loss_text == TRICKY + "last"
    assert [tuple(t) for t in read[2].turns] == [("", "only")] * 2 and read[2].loss_text == ""
    assert [tuple(t) for t in read[None].turns] == [("assistant", "")]
    assert read[1].formatted.count("###") == 5 and read[1].formatted.count("</turn>") == 5
    examples = table.where("conv_id = 1 AND reply IS NOT NULL").orderBy("example").collect()
    assert len(examples) == 2
    assert examples[1].context.startswith(examples[0].context + examples[0].reply)
    assert examples[1].reply == "last" and read[1].formatted.startswith(examples[1].context + "last")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert chat.conversation_digests(chat.training_examples(chat.format_conversations(empty))).count() == 0


PAGE = """<!doctype html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site name</h1></header><nav><a href=/>Home</a></nav>
<div id="cookie-notice">We use cookies for very many different purposes on this site</div>
<article><header><h1>Title</h1></header><p>Short&nbsp;&amp;
 sweet.<p class="ad">Buy now<p>Second<br>line.</p><script>var x = "</p>";</script>
<form>Sign up <input></form><ul><li>one<li>two</ul></article>
<section class="comments"><p>A reader has a lot to say about this article here</p></section>
<footer>&copy; me</footer>"""


def test_article_text():
    assert extract.main_text(PAGE) == "Title\n\nShort & sweet.\n\nSecond line.\n\none\n\ntwo"
    assert extract.main_text("<div class=x><p>No article element here.</p></div>") == "No article element here."
    for nothing in (None, "", "<nav>x</nav>", "<![odd[", "<", "<script>"):
        assert extract.main_text(nothing) in ("", nothing)


def test_introduction_beside_the_story():
    introduction, story = "The introduction of a long report. " * 4, "The story itself goes on and on. " * 30
    page = f"<body><nav>Home</nav><div><div><p>{introduction}</div><div><p>{story}</div></div></body>"
    assert extract.main_text(page) == f"{introduction.strip()}\n\n{story.strip()}"


LONG = "This sentence of the report is long enough to stand for a real paragraph of text. " * 3


def test_articles_side_by_side():
    page = f"<body><article><h2>One</h2><p>{LONG}</article><article><p>Short news.</article></body>"
    assert extract.main_text(page) == f"One\n\n{LONG.strip()}\n\nShort news."


def test_names_that_only_contain_furniture_words():
    page = f"<article><div class='share-price-report'><p>{LONG}</div><div class='share-buttons'>Tell friends</div><p id=ad-hoc>End.</article>"
    assert extract.main_text(page) == f"{LONG.strip()}\n\nEnd."


def test_content_lines_choose_the_region(monkeypatch):
    links = "".join(f"<li><a href=/{i}>More {i}</a>" for i in range(12))
    page = f"""<body><div class=zq1><a href=/>Home</a> <a href=/x>Shop</a></div><div class=zq2><h1>Title</h1></div>
<div class=zq3><p>{LONG}<p>Yes.<p>{LONG}</div><div class=zq4><ul>{links}</ul></div><div class=zq5>(c) 2020 Somebody</div></body>"""
    assert extract.main_text(page) == f"Title\n\n{LONG.strip()}\n\nYes.\n\n{LONG.strip()}"
    monkeypatch.setattr(extract, "content_lines", lambda lengths, tags: lengths > 0)
    assert "Shop" in extract.main_text(page) and "Somebody" in extract.main_text(page)


def test_long_page_of_unclosed_elements():
    assert extract.main_text("<div>some text " * 70_000).count("some text") == 70_000


def test_extract_rows(spark):
    rows = [(1, "u", PAGE, 1), (1, "u", PAGE, 1), (None, None, None, 1)]
    out = extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [r.n_chars for r in out] == [len(r.text) for r in out] and len(out) == 3
    assert extract.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_url_rules_and_judgement(spark):
    model = urls.train_url_model(spark.createDataFrame(labelled_urls(), "url string, label double"))
    cases = {
        "http://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1#x": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "https://best-casino-bonus.org/free-spins": ("best-casino-bonus.org", "/free-spins", None, "block"),
        "https://www.university-library.org/history": ("www.university-library.org", "/history", None, "allow"),
    }
    rows = [(i, u, "extra") for i, u in enumerate([*cases, None, "no scheme", ""])]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), model).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got[: len(cases)]] == list(cases.values())
    assert all((r.host, r.path, r.rule) == ("", "", None) for r in got[len(cases) :])


def test_held_out_urls(spark):
    rows = labelled_urls()
    train, held = rows[::2] + rows[1::4], rows[3::4]
    model = urls.train_url_model(spark.createDataFrame(train, "url string, label double"))
    pages = spark.createDataFrame([(int(y), u) for u, y in held], "page_id long, url string")
    right = sum((r.verdict == "block") == (r.page_id == 1) for r in urls.judge_urls(pages, model, ()).collect())
    assert right >= 0.7 * len(held)
