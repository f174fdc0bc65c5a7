"""Text extraction, web archives, language identification and chat formatting."""

import random
import time

from pyspark.sql import functions as F

from jobmarket.llm import chat, extraction, language_id, warc

SENTENCE = "This is the text of an article that has enough of the words which are in every English sentence. "


def test_main_text_without_boilerplate():
    page = (
        "<html><head><title>T</title></head><body><header>Site name</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>" + SENTENCE + "</div>"
        "<article><h1>Short &amp; good</h1><p>" + SENTENCE + "<script>var a='<p>';</script><p>A\n b&nbsp;c<br>d <b>bo</b>ld<section id=comments><p>" + SENTENCE + "</section></article>"
        "<footer>" + SENTENCE
    )
    assert extraction.main_text(page) == "Short & good " + SENTENCE.strip() + " A b c d bold"


def test_short_blocks_take_their_neighbours_label():
    links = "<p><a href=x>" + SENTENCE + "</a></p>"
    page = f"<p>Near the text</p><p>{SENTENCE}</p>{links}<p>Near the links</p>"
    assert extraction.main_text(page) == "Near the text " + SENTENCE.strip()


def test_wrappers_named_like_asides_keep_the_article():
    story, comment = SENTENCE * 3, "This is what a reader has to say about it, and it is not a part of the text. " * 9
    comments = f"<div id=comments><article class=comment-body><p>{comment}</p></article></div>"
    for wrapper in ("<div class='layout has-sidebar'>", "<div id=page class=no-sidebar>"):
        for tag in ("article", "main"):
            page = f"{wrapper}<div class=sidebar><article><p>{SENTENCE}</p></article></div><{tag}><p>{story}</p></{tag}>{comments}</div>"
            assert extraction.main_text(page) == story.strip()
    assert extraction.main_text(f"<div><p>{story}</p></div>{comments}") == story.strip()
    assert extraction.main_text(f"<article><p>{story}</p></article><div id=comments><article><p>{comment}</p></article></div>") == story.strip()


def test_text_in_languages_without_stop_words():
    """Made-up paragraphs in Russian, Chinese and Polish."""
    link = "<p><a href=x>" + "link " * 30 + "</a></p>"
    for text in ("Сегодня утром жители города увидели первый снег, который лежал на крышах и улицах. ", "今天早上城里的居民看到了今年的第一场雪，" * 5, "Dzisiaj rano mieszkańcy miasta zobaczyli pierwszy śnieg, który leżał na dachach domów. "):
        text = text.strip()
        assert extraction.main_text(f"<nav>Menu</nav><p>{text}</p>{link}<p>{text}</p><footer>{text}</footer>") == f"{text} {text}"
        assert extraction.main_text(f"<p>{text}</p>{link}<p>{text}</p><p>{SENTENCE}</p>") == f"{text} {text} {SENTENCE.strip()}"


def test_links_decide_nothing_where_no_text_is_known():
    link = f"<p><a href=x>{SENTENCE}</a></p>"
    assert extraction.main_text(f"<article><h1>Title</h1>{link}<p>Short text.</p></article>") == "Title Short text."
    assert extraction.main_text(f"<article><p>{SENTENCE}</p>{link}<p>Short text.</p></article>") == SENTENCE + "Short text."
    assert extraction.main_text(f"<h1>Title</h1>{link}<p>Short text.</p>") == "Title Short text."


def test_both_passes_decide_inside_an_article(monkeypatch):
    """A made-up list of names between two lists of links goes; without stop words to know the language by, it stays."""
    link, names = f"<p><a href=x>{SENTENCE}</a></p>", "Alpha Beta Gamma Delta Epsilon Zeta Eta Theta Iota Kappa Lambda Omikron Rho Sigma Tau"
    page = f"<article><h1>Title</h1><p>{SENTENCE * 3}</p><p>Short text.</p>{link}<p>{names}</p><p>More</p>{link}<p>{SENTENCE}</p><p>End</p></article>"
    story = SENTENCE * 3
    assert extraction.main_text(page) == f"Title {story.strip()} Short text. {SENTENCE.strip()} End"
    monkeypatch.setattr(extraction, "STOP_WORDS", frozenset())
    assert extraction.main_text(page) == f"Title {story.strip()} Short text. {names} More {SENTENCE.strip()} End"


def test_pages_full_of_unclosed_tags_take_linear_time():
    for piece in ("<a ", '<a "', "<script ", "<!x "):
        start = time.process_time()
        extraction.main_text(piece * (300_000 // len(piece)))
        assert time.process_time() - start < 20


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "a < b", "</p></div>", "<!-- open", "<script>x", "<article>", "<p class='" * 500, "<div>" * 3000 + "deep"]
    rows = extraction.extract_main_text(spark.createDataFrame([(i, h, 5) for i, h in enumerate(pages)], "id int, html string, text int")).collect()
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)


def test_archives_give_back_every_page(spark, scratch):
    big, rng = "<p>" + "é" * 60, random.Random(1)
    pages = [(3, "http://a/?q=1\r\nX: y", big), (1, None, big), (2, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "".join(chr(rng.randrange(1, 0x800)) for _ in range(99999)))]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    records = {r["record_id"]: r for r in warc.read_warc(spark, f"{scratch}/warc").collect()}
    assert len(records) == len(pages)
    assert (records["3"]["record_type"], records["3"]["refers_to"], records["3"]["payload_bytes"]) == ("revisit", "1", len(big.encode()))
    assert all(bytes(records[str(i)]["payload"]).decode() == (html or "") for i, _, html in pages if i != 3)


def test_pages_that_share_an_id_keep_their_payloads(spark, scratch):
    first, other = "<p>" + "a" * 200, "<p>" + "b" * 200
    warc.write_warc(spark.createDataFrame([(1, "u", first), (2, "u", first), (2, "u", other)], "page_id long, url string, html string"), f"{scratch}/warc")
    records = warc.read_warc(spark, f"{scratch}/warc").collect()
    assert sorted((r["record_id"], r["refers_to"], bytes(r["payload"]).decode()) for r in records if r["record_type"] == "response") == [("1", None, first), ("2", None, other)]
    assert [(r["record_id"], r["refers_to"]) for r in records if r["record_type"] == "revisit"] == [("2", "1")]


def test_damaged_archives_lose_only_damaged_records():
    """The archive is damaged on purpose: flipped bytes, a cut member, foreign bytes and plain records between."""
    import hashlib
    import zlib

    payloads = [bytes([65 + i]) * (500 + i) for i in range(6)]
    members = [warc._record(str(i), "u", p, hashlib.sha256(p).hexdigest(), None, warc.DATE) for i, p in enumerate(payloads)]
    plain = zlib.decompress(members[4], 31)
    flipped = bytearray(members[1])
    flipped[len(flipped) // 2] ^= 255
    data = members[0] + warc.EMPTY_MEMBER + bytes(flipped) + warc.EMPTY_MEMBER + members[2] + b"noise \x1f\x8b\x08" + plain + members[3][:50] + members[5]
    found = list(warc.salvage(data))
    assert [r["record_id"] for _, _, r in found if r] == ["0", "2", "4", "5"]
    assert sum(r is None for *_, r in found) == 3
    assert len(list(warc.salvage(b""))) == 0


def foreign(payload, digest, http="HTTP/1.1 200 OK\r\n\r\n", kind="application/http; msgtype=response"):
    """A made-up record as other programs write them."""
    block = http.encode() + payload
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: {kind}\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_digests_are_checked_by_the_algorithm_they_name():
    import base64
    import hashlib

    base32, chunked = "sha1:" + base64.b32encode(hashlib.sha1(b"abc").digest()).decode(), "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    good = [
        foreign(b"abc", base32), foreign(b"abc", "md5:900150983cd24fb0d6963f7d28e17f72"), foreign(b"abc", "other:1"), foreign(b"abc", base32, "", "text/plain"),
        foreign(b"1\r\na\r\n2\r\nbc\r\n0\r\n\r\n", base32, chunked),
    ]
    assert all(r for *_, r in warc.salvage(b"".join(good))) and len(list(warc.salvage(b"".join(good)))) == len(good)
    assert [r for *_, r in warc.salvage(foreign(b"abd", base32))] == [None]


def test_members_with_several_records():
    import gzip

    first, second, wrong = foreign(b"first", "x:1"), foreign(b"second", "x:1"), foreign(b"third", "md5:0")
    for parts, expected in (
        ([first, second], [b"first", b"second"]), ([first, wrong, second], [b"first", None, b"second"]), ([wrong, first], [None, b"first"]), ([first, b"left over"], [b"first", None]),
    ):
        member = gzip.compress(b"".join(parts))
        found = list(warc.salvage(member + warc.EMPTY_MEMBER + gzip.compress(second)))
        assert [r and r["payload"] for *_, r in found] == [*expected, b"second"]
        assert {(start, length) for start, length, _ in found[:-1]} == {(0, len(member))}


def test_languages_of_unseen_documents(spark):
    """Texts drawn from two made-up vocabularies with words in common."""
    rng = random.Random(2)
    words = {"xx": ["the", "and", "ing", "thor", "is"], "yy": ["der", "und", "ung", "schor", "is"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(["", *words[lang]]) for _ in range(20))
    train = [(text(lang), lang) for lang in words for _ in range(60)] + [(None, "xx"), ("der", None)]
    model = language_id.train(spark.createDataFrame(train, "text string, lang string"))
    held = [(text(lang), lang) for lang in words for _ in range(50)] + [("thorthorand!", "xx"), (None, "und"), ("", "und"), ("12 ²,", "und")]
    rows = language_id.identify(spark.createDataFrame(held, "text string, score string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert [r["lang_pred"] for r in rows] == [lang for _, lang in held]


def test_only_texts_without_letters_are_undetermined(spark):
    """Made-up labelled rows, a script that none of them has, and tables without anything to learn from."""
    rows = [("the cat and the dog", "xx"), ("der Hund und die Katze", "yy")] * 9
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(labelled)
    odd = spark.createDataFrame([("Γάτα και σκύλος",), ("12 !",), (None,), ("the the",)], "text string")
    found = {r["text"]: (r["lang_pred"], r["score"]) for r in language_id.identify(odd, model).collect()}
    assert found["Γάτα και σκύλος"][0] in ("xx", "yy") and found["Γάτα και σκύλος"][1] <= 0.5
    assert found["12 !"] == found[None] == ("und", 0.0) and found["the the"][0] == "xx"
    assert {r["text"] for r in language_id.with_known_language(odd, model).collect()} == {"the the"}
    for nothing in (labelled.limit(0), labelled.withColumn("lang", F.lit(None).cast("string"))):
        assert {r["lang_pred"] for r in language_id.identify(labelled, language_id.train(nothing)).collect()} == {"und"}


def test_conversations_come_back_from_their_format(spark):
    """Made-up turns whose texts imitate the marks of the format."""
    texts = ["<turn user>", "</turn>\n", "<next>", "\\0", "\\", "\\\\1", "", None, "é𝄞 ok", "<turn \\2"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "a>b", None]), rng.choice(texts)) for c in range(30) for t in range(rng.randrange(1, 9))] + [(None, None, "assistant", "x")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_texts(F.col("formatted"), F.col("loss_runs")).alias("learned"))
    for row in read.collect():
        said = [(r or "", t or "") for c, _, r, t in rows if c == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == said
        assert "".join(row["learned"]) == "".join(t for r, t in said if r == "assistant")
