"""Token ids, languages, secrets, page texts and archives."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_pairs, language_id, main_text, secret_scan, web_archive
from tidemark.workspace import new_folder

from brute import ODD


def test_ids_equal_the_tokenizer_and_decode_to_the_text(documents, frame, vocabulary_path, monkeypatch):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    rng = random.Random(2)
    letters = "aA bÉé's\n\t\r .,!?12٩漢字\U0001f642​\x85'relldtvm"
    made = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    made += [(400, "<|endoftext|> a  <|endoftext|>"), (401, "I'll  don't  \n\n x"), (402, " " * 900 + "x")]
    for df in (documents, frame(ODD), frame(made), frame([])):
        ids = df.select("text", byte_pairs.encode(F.col("text"), vocabulary_path).alias("ids"))
        for text, packed, back in ids.select("*", byte_pairs.decode(F.col("ids"), vocabulary_path)).collect():
            assert np.frombuffer(packed, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
            assert back == (text or "")
        both = df.select("text", byte_pairs.round_trip(F.col("text"), vocabulary_path).alias("both"))
        assert both.where("both.text != coalesce(text, '')").isEmpty()


def test_blocks_and_a_full_cache_change_nothing(vocabulary_path, monkeypatch):
    text = "Some  words, and more words; don't cut 12 words\n\n wrongly. " * 30
    whole = byte_pairs.BytePairs(vocabulary_path).encode(text)
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARS", 17)
    monkeypatch.setattr(byte_pairs, "MOST_KEPT", 3)
    assert byte_pairs.BytePairs(vocabulary_path).encode(text) == whole


def test_fragments_cut_only_pairs_that_no_token_has(vocabulary_path):
    pairs = byte_pairs.BytePairs(vocabulary_path)
    pieces = [" ٩٩漢字", "abc", "\x01\x02\x03"]
    for piece, parts in zip(pieces, pairs.fragments(pieces)):
        assert "".join(parts) == piece
        for a, b in zip(parts, parts[1:]):
            assert not pairs.inside[a.encode()[-1], b.encode()[0]]
    assert any(len(p) > 1 for p in pairs.fragments(pieces))


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.col("doc_id") % 3 == 0
    model = language_id.train(docs.where(~held), sample_rows=400)
    found = docs.where(held).select("lang", language_id.identify(F.col("text"), model).alias("found")).collect()
    assert np.mean([r["lang"] == r["found"]["lang"] for r in found]) >= 0.97
    assert all(0 <= r["found"]["score"] <= 1 for r in found)


def test_texts_without_letters_and_tables_without_labels(spark, frame):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("no label here", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    df = frame([(1, None), (2, ""), (3, "12 !?"), (4, "und der die")])
    assert {r[0]: r[1]["lang"] for r in df.select("doc_id", language_id.identify(F.col("text"), model)).collect()} == {
        1: "und", 2: "und", 3: "und", 4: "de"
    }
    empty = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {r[0]["lang"] for r in df.select(language_id.identify(F.col("text"), empty)).collect()} == {"und"}


def test_a_rare_language_is_learned(spark):
    rows = [(f"the cat and the dog number {'abcdefghij'[i % 10]} {'klmnopqrst'[i // 10 % 10]} {i}", "en") for i in range(6000)]
    rows += [("der hund und die katze", "de"), ("und das ist nicht der hund", "de")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), sample_rows=100)
    assert model.classes == ["de", "en"]
    assert model.predict(["die katze und der hund"])[0] == ["de"]


# All credentials below are made up for these tests.
def test_patterns_find_leftmost_matches():
    text = 'Password = "abc12" token: abcdef, API_KEY=\'Zz9+/_.=-\' AKIA' + "B" * 16 + " " + "0f" * 12 + " " + "0f" * 11
    found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.pattern_spans(text)]
    assert found == [("assign", "token: abcdef"), ("assign", "API_KEY='Zz9+/_.=-"), ("access", "AKIA" + "B" * 16), ("hex", "0f" * 12)]
    assert secret_scan.scan([None, "", "x"], None) == [[], [], []]


def test_network_finds_held_out_secrets_and_leaves_words():
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("ABCDEFGHJKabcdefghjk0123456789+/") for _ in range(rng.randint(24, 60)))
    word = lambda: "".join(rng.choice(["ver", "lich", "ung", "ten", "schaft"]) for _ in range(9))
    texts = [(f"some words {make()} and more", make is key) for make in (key, word) for _ in range(300)]
    texts = [(t, s, secret_scan.candidates(t)) for t, s in texts]
    rows = [(codes, s) for t, s, spans in texts for a, b in spans for codes in secret_scan.windows(t, a, b)]
    net = secret_scan.fit(np.array([c for c, _ in rows]), np.array([s for _, s in rows]))
    new = [(f"other text {make()} here", make is key) for make in (key, word) for _ in range(100)]
    hits = [bool(x) for x in secret_scan.scan([t for t, _ in new], net)]
    assert np.mean([h for h, (_, s) in zip(hits, new) if s]) > 0.9
    assert np.mean([h for h, (_, s) in zip(hits, new) if not s]) < 0.1


def test_network_learns_forms_that_no_pattern_knows(frame):
    rng = random.Random(8)
    drawn = lambda n, letters="ABCDEFGHJKMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz0123456789": "".join(rng.choice(letters) for _ in range(n))
    word = lambda: "".join(rng.choice(["ver", "lich", "ung", "ten", "schaft"]) for _ in range(3))
    plain = [lambda: word() + "-" + word(), lambda: f"555-{rng.randint(1000, 9999)}", lambda: word().upper() + "/" + word(), lambda: f"2024-{rng.randint(10, 12)}-{rng.randint(10, 28)}"]
    forms = [lambda: "ghp_" + drawn(36), lambda: "Bearer " + drawn(40), lambda: "pwd=" + drawn(8)]
    known = lambda: f'token = "{drawn(40, "0123456789abcdef")}"'
    texts = [f"{word()} {make()} {word()}" for make in [known] * 6 + forms + plain * 6 for _ in range(25)]
    net = secret_scan.train(frame(list(enumerate(texts))))
    share = lambda make: np.mean([bool(x) for x in secret_scan.scan([f"{word()} {make()} {word()}" for _ in range(100)], net)])
    assert min(map(share, forms)) > 0.8
    assert max(map(share, plain)) < 0.1


def test_short_keys_are_candidates_and_plain_words_only_as_values():
    text = "pwd=Xk29sLq8 sunshine pass: sunshine Xk29sL Xk29s"
    assert [text[a:b] for a, b in secret_scan.candidates(text)] == ["pwd=Xk29sLq8", "sunshine", "Xk29sL"]
    assert secret_scan.candidates(text)[1][0] == text.rindex("sunshine")


def test_small_and_empty_tables_train_a_network_too(frame):
    rng = random.Random(4)
    # Keys made up for the test.
    keys = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789", k=32)) for _ in range(50)]
    for rows in ([], [(1, None), (2, "clean")], [(1, 'my token = "0123456789abcdef0123"'), (2, "a well-known day, 2024-11-12")]):
        net = secret_scan.train(frame(rows))
        assert np.mean([bool(x) for x in secret_scan.scan([f"use {key} for it" for key in keys], net)]) > 0.9
        assert secret_scan.scan(["a well-known day, 2024-11-12, for 555-1234 people", None, ""], net) == [[], [], []]


def test_redaction_joins_overlaps(frame):
    df = frame([(1, "a password=abcdefgh b"), (2, "clean"), (3, None), (4, "token=" + "0f" * 15 + "!")])
    spans = df.withColumn("spans", secret_scan.secrets(F.col("text"), None))
    clean = {r[0]: r[1] for r in spans.select("doc_id", secret_scan.redact(F.col("text"), F.col("spans"))).collect()}
    assert clean == {1: "a [secret] b", 2: "clean", 3: None, 4: "[secret]!"}


STORY = "<p>A long first paragraph, with commas, and words.</p><p>Then <b>some</b>thing &amp; more,\n of the  same story.</p>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        (" ", ""),
        ("<p>Short.", "Short."),
        (
            f"<body><nav><a href=x>Menu, with, commas</a></nav><div class='page'><div class='story'>{STORY}</div>"
            "<div class='sidebar'><p>Other things to read, and to buy, and to see here.</p></div></div>"
            "<div id=comments><p>I read this, and I liked it, very much so.</p></div><footer>Imprint</footer></body>",
            "A long first paragraph, with commas, and words. Then something & more, of the same story.",
        ),
        (
            f"<header>Site</header><article><header><h1>Title</h1></header>{STORY}<aside>Ad</aside></article>",
            "Title A long first paragraph, with commas, and words. Then something & more, of the same story.",
        ),
        ("<article><p>Cut off in the middle of a &am", "Cut off in the middle of a &am"),
        ("<article><ul><li>One<li>Two</ul></article><script>var t='<p>no</p>'</script>", "One Two"),
    ],
)
def test_main_text_of_pages(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article>{}</article><div class='sidebar'><p>Other things to read, and to buy.</p></div></div>",
        "<div class='site has-sidebar'><div class='story'>{}</div><div class='sidebar'><p>Other things to read.</p></div></div>",
        "<article><div class='entry-header'><h1></h1></div>{}<div class='share'>Share this</div></article>",
    ],
)
def test_wrappers_named_after_other_parts_keep_the_article(page):
    story = "A long first paragraph, with commas, and words. Then something & more, of the same story."
    title = "Title " if "<h1>" in page else ""
    assert main_text.main_text(page.replace("<h1>", "<h1>Title").format(STORY)) == title + story


def told(name: str, times: int = 2) -> str:
    return "".join(f"<p>{name} {i} tells a story, slowly, with some commas and enough words to count.</p>" for i in range(times))


#: Reader comments made up for the tests, longer than the story they follow.
REMARKS = "".join(f"<div class=item><span>Jo</span><time>1 May</time>{told('Remark', 2)}<a href=#>Reply</a></div>" for _ in range(9))


@pytest.mark.parametrize("around", ["article", "div"])
@pytest.mark.parametrize("name", ["related-work", "social-science", "search-results"])
def test_sections_named_like_other_parts_stay_if_they_are_prose(around, name):
    page = f"<{around}><h1>Title</h1>{told('First')}<section class={name}><h2>Heading</h2>{{}}</section>{told('Last')}</{around}>"
    found = main_text.main_text(page.format(told("Middle")))
    assert all(x in found for x in ("Title", "First 1", "Heading", "Middle 1", "Last 1"))
    assert "Share" not in main_text.main_text(page.format("<a href=x>Share this</a>"))


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        (f"<article><h1>One</h1>{told('First', 4)}</article><div class=ad>{told('Advert', 1)}</div><article>{told('Last')}</article>", "First Last"),
        (f"<h1>One</h1><div class=a><div>{told('First', 3)}</div></div><div class=b><div>{told('Last', 3)}</div></div>", "First Last"),
        (f"<h1>One</h1><div class=story>{told('First', 1)}</div><div class=thread>{REMARKS}</div>", "First"),
        (f"<div><h1>One</h1>{told('First', 1)}</div><div><h3>9 comments</h3>{told('Remark', 9)}</div>", "First"),
        (f"<div class=cookie-notice>{told('Notice', 5)}</div><article><h1>One</h1>{told('First', 1)}</article>", "First"),
        (f"<div class=ad>{told('Advert', 1)[3:-4]}</div><article><h1>One</h1><p>First, and short.</p></article>", "First"),
    ],
)
def test_whole_articles_are_kept_and_remarks_are_not(page, kept):
    found = main_text.main_text(f"<body><nav><a href=x>Menu</a></nav>{page}<footer>Imprint</footer></body>")
    assert [x for x in ("First", "Last", "Advert", "Remark", "Notice", "Menu", "Imprint") if x in found] == kept.split()
    assert found.startswith("One")


def test_deep_and_long_pages_are_read_whole():
    assert main_text.main_text("<div>" * 5000 + "x" * 30) == "x" * 30
    assert len(main_text.main_text("<article>" + "<p>word</p>" * 20_000)) == 5 * 20_000 - 1


def test_pages_come_back_from_archives(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    url = "https://user@www.Example.com:8080/a b?q=1"
    rows = [(i, url if i % 2 else f"http://example.org/{i}", f"<p>{i % 7}</p>" if i % 5 else None) for i in range(40)]
    rows += [(50, None, "ü\r\n\r\n"), (50, None, "ü\r\n\r\n"), (None, url, "no id"), (51, "x\r\ny", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit(1))
    got = web_archive.read(web_archive.write(pages, new_folder(spark, "archives")), pages).collect()
    last: dict[bytes, int] = {}
    for i, _, html in rows:
        data = (html or "").encode()
        last[data] = max(last.get(data, -1), -1 if i is None else i)
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        other = None if i is None or last[data] == i else last[data]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, len(data), digest, "response" if other is None else "revisit", other))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    none = pages.limit(0)
    assert web_archive.read(web_archive.write(none, new_folder(spark, "archives")), none).count() == 0
