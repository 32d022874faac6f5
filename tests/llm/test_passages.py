"""Removal of repeated word passages, against a plain search."""

from __future__ import annotations

import hashlib
import random

from cragcast.llm import passage_dedup


def expected(rows, length):
    """Per row: words, removed words and the digest of the others."""
    texts = [(2 ** 63 if doc is None else doc, (text or "").encode().split()) for doc, text in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, doc), doc)
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        yield None if doc == 2 ** 63 else doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()


def made_up_rows():
    """Texts that share passages of many lengths, whole copies, repeated rows and ids, and odd texts."""
    rng = random.Random(5)
    passage = [f"w{i}" for i in range(60)]
    rows = []
    for doc in range(60):
        own = [rng.choice("abcdefgh") + str(rng.randint(0, 40)) for _ in range(30)]
        start, size = rng.randint(0, 30), rng.randint(5, 30)
        rows.append((doc, " ".join(own[:15] + passage[start:start + size] + own[15:])))
    common = " ".join(passage[:7])
    rows += [(100 + i, f"{common} {i} {common} {i % 9} {common}") for i in range(30)]
    rows += [(200, rows[3][1]), (201, rows[3][1].replace(" ", "\n")), (202, "x " * 40), (203, "x " * 30), (204, None),
             (205, ""), (206, " \t\n"), (207, "no break " * 20), (208, "é\x1f" * 3000), rows[5], (6, rows[7][1]),
             (None, rows[8][1]), (None, "short")]
    return rows


def test_repeated_passages_are_removed_word_for_word(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, doc string, size int")
    for length, seed in [(13, 6), (5, 2), (3, 3)]:
        found = passage_dedup.without_repeated_passages(documents, length, seed).collect()
        for row in found:
            words = (row["kept"]).encode().split()
            assert sum(span["words"] for span in row["spans"]) == row["n_removed"] == row["n_words"] - len(words)
            assert all(span["words"] >= length for span in row["spans"])
        assert (sorted(map(repr, ((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found)))
                == sorted(map(repr, expected(rows, length))))


def test_no_documents(spark):
    assert passage_dedup.without_repeated_passages(
        spark.createDataFrame([], "doc_id long, text string")).count() == 0
