"""Page text, WARC archives and chat formatting: exact results on made-up pages and turns."""

from __future__ import annotations

import base64
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from freightlens.llm import chat, html_text, warc
from freightlens.session import new_work_dir

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookie-notice">We use cookies for many things here.</div>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="wrap"><article><h2>Title &amp; more</h2>
<p>First <b>bold</b> words,   and a line<br>break &eacute;.<p class="ad">Buy this now<p>Short.</p><ul><li>item</ul>
<form><input>Search</form></article><aside>Beside the article</aside></div>
<div class="comments"><p>A reader's comment that is long enough to look like an article of its own.</p></div><footer>&copy; x</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "Title & more\n\nFirst bold words, and a line break é.\n\nShort.\n\nitem"
    assert html_text.main_text("just text") == "just text"
    assert [html_text.main_text(t) for t in (None, "", "<nav>menu</nav>", "<p></p>", "<")] == ["", "", "", "", "<"]


def test_names_of_wrappers_and_headings_do_not_hide_the_article():
    article = '<h2 id="related-work">Related work</h2><p>A paragraph of the article, long enough to count.</p>'
    want = "Related work\n\nA paragraph of the article, long enough to count."
    for name in ("content has-sidebar", "post with-comments", "sidebar"):
        assert html_text.main_text(f'<div class="{name}"><article>{article}</article></div>') == want
        assert html_text.main_text(f'<body><div class="{name}">{article}</div><div class="site-footer">Us</div>') == want


LONG = "A paragraph of the article that is long enough to count as its content. " * 3


def test_text_outside_the_main_block_stays():
    want = f"Title\n\nIntro.\n\n{LONG.strip()}\n\n{LONG.strip()}"
    assert html_text.main_text(f"<body><h1>Title</h1><p>Intro.</p><div><p>{LONG}</p><p>{LONG}</p></div>") == want
    sections = f"<section><p>{LONG}</p><p>{LONG}</p></section><section><p>Short end.</p></section>"
    assert html_text.main_text(f"<body>{sections}").endswith("\n\nShort end.")
    links = '<div><a href="/">Home</a> | <a href="/b">About us</a></div>'
    assert html_text.main_text(f"<body>{links}<div><p>{LONG}</p></div>{links}") == LONG.strip()


def test_forms_around_the_page_and_open_menus():
    page = f"<h1>Title</h1><p>{LONG}</p>"
    want = f"Title\n\n{LONG.strip()}"
    search = "<form><label>Search</label><input><button>Go</button></form>"
    assert html_text.main_text(f"<body><form action='/'>{page}<select><option>x</select></form></body>") == want
    assert html_text.main_text(f"<body>{search}{page}") == want and html_text.main_text(f"<body>{search}") == ""
    assert html_text.main_text(f"<body><nav><ul><li><a href='/'>Home</a></ul>{page}") == want
    for name in ("ad-slot", "user-comments"):
        assert html_text.main_text(f"<body>{page}<div class='{name}'><p>Not the article.</p></div>") == want


def test_a_very_long_page_comes_back_whole():
    text = "word " * 200_000 + "end"
    assert html_text.main_text(f"<body><nav>menu</nav><p>{text}</p>") == text


def test_extracted_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (None, None, None)], "page_id long, html string, text string")
    rows = html_text.extract_text(pages).collect()
    assert [r.asDict().keys() for r in rows] == [{"page_id", "text"}] * 2
    assert rows[0]["text"].startswith("Title") and rows[1]["text"] == ""
    assert html_text.extract_text(pages.limit(0)).count() == 0


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archives_give_back_every_record(spark):
    # Made-up payloads that hold whole records of their own.
    posing = f"{warc.MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(i, f"http://a/{i}", posing * (i % 3) + "é" * (i * 20 % 900)) for i in range(150)]
    pages += [(200, None, None), (201, "a b", ""), (202, "u", "same"), (203, "u", "same"), (203, "u", "same"), (None, "u", "same")]
    path = new_work_dir(spark, "test-archives")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
        warc.write_archives(frame, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")  # so that files are read in many blocks
        rows = warc.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(pages)
    largest = {}
    for page, _, html in pages:
        largest[_digest(html)] = max(largest.get(_digest(html), -1), page if page is not None else -1)
    sizes = {_digest(html): len((html or "").encode()) for _, _, html in pages}
    responses = [r for r in rows if r["record_type"] == "response"]
    assert sorted((int(r["record_id"]), r["payload_digest"]) for r in responses) == sorted((p, d) for d, p in largest.items())
    for r in rows:
        assert r["payload_bytes"] == sizes[r["payload_digest"]]
        if r["record_type"] == "revisit":
            assert int(r["refers_to"]) == largest[r["payload_digest"]]


def test_small_payloads_are_not_revisited(spark):
    path = new_work_dir(spark, "test-small")
    pages = spark.createDataFrame([(1, "u", "x"), (2, "u", "x"), (3, "u", "long"), (4, "u", "long")], "page_id long, url string, html string")
    warc.write_archives(pages, path, revisit_from=3)
    kinds = {r["record_id"]: r["record_type"] for r in warc.read_archives(spark, path).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}
    empty = new_work_dir(spark, "test-none")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_archives_have_the_required_fields_and_damage_is_an_error(spark):
    path, damaged = new_work_dir(spark, "test-fields"), new_work_dir(spark, "test-damaged")
    pages = spark.createDataFrame([(i, "u", f"page {i // 2}") for i in range(6)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), path, crawled_at=datetime(2025, 3, 10, 8, tzinfo=UTC))
    text = "".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    records = [record.partition("\r\n\r\n")[0] for record in text.split(warc.MAGIC)[1:]]
    assert len(records) == 6
    for header in records:
        fields = dict(line.split(": ", 1) for line in header.split("\r\n"))
        assert {"WARC-Type", "WARC-Record-ID", "Content-Length"} <= set(fields)
        assert fields["WARC-Date"] == "2025-03-10T08:00:00Z"
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
    # Text corrupted for the test: the third record claims another length.
    third = text.index("Content-Length: ", text.index(records[2])) + len("Content-Length: ")
    text = (text[:third] + "9" + text[third:]).removesuffix("\r\n\r\n")
    spark.createDataFrame([(text,)], "value string").write.option("lineSep", "\r\n\r\n").text(damaged)
    with pytest.raises(ValueError, match="no sound record"):
        warc.read_archives(spark, damaged)


def test_chats_round_trip(spark):
    # Made-up turns whose texts and roles look like control strings.
    turns = [
        (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nhi"),
        (1, 1, "user", "<\\|im_end|> <\\\\| <|"),
        (1, 3, "user\nodd <|x", None),
        (1, None, "assistant", "<"),
        (2, 1, None, ""),
        (None, 1, "assistant", "alone"),
        (None, 1, "assistant", "alone"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(frame)
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in formatted.select("conv_id", chat.read_turns(F.col("text")).alias("turns")).collect()}
    assert back == {
        1: [("user", turns[1][3]), ("assistant", turns[0][3]), ("user\nodd <|x", ""), ("assistant", "<")],
        2: [("", "")],
        None: [("assistant", "alone")] * 2,
    }
    examples = chat.training_examples(formatted).where("conv_id = 1").orderBy("example").collect()
    replies = [e["text"][e["loss_start"] : e["loss_end"]] for e in examples]
    assert replies == ["<\\|im_end|>\n<\\|im_start|>user\nhi", "<"]
    assert all(e["text"][e["loss_end"] :] == chat.END for e in examples)
    assert examples[1]["text"].startswith(examples[0]["text"])  # all earlier turns are context
    digests = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[1]["loss_chars"] == len(turns[0][3]) + 1 and digests[2]["loss_chars"] == 0
    assert digests[1]["loss_sha256"] == hashlib.sha256((turns[0][3] + "<").encode()).hexdigest()
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0))).count() == 0
