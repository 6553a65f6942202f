"""Token alignment against whole texts encoded at once and compared byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import queries, token_alignment
from tidemark.llm.byte_pairs import token_texts

TEXTS = [
    "The quick brown fox, the quicker fox.",
    "The quick brown fox, the quicker fox.",
    " two  blanks\n\n  and\ta tab \n x  ",
    "Größe naïve 東京都 🙂🙂 ña" * 3,
    "<|endoftext|> and <s> </s> <unk> <0x41> stay text",
    "a▁b is lost",
    "x" * 3000 + " " + "ab1!" * 500,
    " ",
    "",
    None,
    "can't won't I'll 12345 3.14 m end\x00\x1c a",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, paths):
    """Rows of (n_a, n_b, n_groups, n_links, n_best, count_sum, groups), from each byte's token on either side."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    bytes_a = token_texts(paths[0])
    linked, rows = [], []
    for text in texts:
        if not text:
            linked.append(Counter())
            rows.append((0, 0, 0, ""))
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        as_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        parts_a, parts_b = [bytes_a[i] for i in ids_a], [as_bytes(i) for i in ids_b]
        if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            linked.append(Counter())
            rows.append((0, 0, 0, ""))
            continue
        links, groups, i, k = Counter(), [], 0, 0
        while i < len(ids_a):
            j, m, end_a, end_b = i + 1, k + 1, len(parts_a[i]), len(parts_b[k])
            while end_a != end_b:
                if end_a < end_b:
                    end_a += len(parts_a[j])
                    j += 1
                else:
                    end_b += len(parts_b[m])
                    m += 1
            groups.append(",".join(map(str, ids_a[i:j])) + "|" + ",".join(map(str, ids_b[k:m])))
            links.update((x, y) for x in ids_a[i:j] for y in ids_b[k:m])
            i, k = j, m
        linked.append(links)
        rows.append((len(ids_a), len(ids_b), len(groups), ";".join(groups)))
    counts = Counter(pair for links in linked for pair in links)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    best = [sum(n for p, n in links.items() if counts[p] == highest[p[0]]) for links in linked]
    return [(*r[:3], sum(l.values()), g, sum(n * counts[p] for p, n in l.items()), r[3]) for r, l, g in zip(rows, linked, best)]


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def test_equals_plain_alignment(frame, paths):
    aligned = token_alignment.align_tokens(frame(list(enumerate(TEXTS))), *paths)
    for most_sent in (0, token_alignment.MOST_SENT):
        rows = token_alignment.rate_links(aligned, most_sent).fillna("", ["groups"]).orderBy("doc_id").collect()
        assert [tuple(r[c] for c in COLUMNS) for r in rows] == plain(TEXTS, paths)


def test_repeated_ids_other_columns_and_no_rows(frame, paths):
    schema = "doc_id long, text string, links string, row int"
    twice = frame([(7, "one two", "x", 1), (7, "one two", "x", 1), (None, "one", None, None)], schema)
    rows = token_alignment.rate_links(token_alignment.align_tokens(twice, *paths)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in rows] == [(None, 1, 3), (7, 2, 5), (7, 2, 5)]
    assert token_alignment.rate_links(token_alignment.align_tokens(frame([]), *paths)).count() == 0


def test_registered_columns(spark, sf001, documents, paths):
    found = queries.aligned_tokens(spark, sf001).orderBy("doc_id").collect()
    texts = [r.text for r in documents.orderBy("doc_id").collect()]
    expected = [(*r[:6], hashlib.sha256(r[6].encode()).hexdigest() if r[6] else "") for r in plain(texts, paths)]
    assert [tuple(r)[1:] for r in found] == expected
