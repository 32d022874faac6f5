"""Spelling variants, against a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from cragcast.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, ratio=10):
    counts = Counter(word.translate({c: c + 32 for c in range(65, 91)}) for text in texts
                     for word in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(word) >= 7)
    counts = {word: n for word, n in counts.items() if n >= 2}
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_a_search_over_all_pairs(spark):
    """Made-up words: runs of equal letters, ties, chains of forms, letters beyond ASCII and very long words."""
    rng = random.Random(2)
    texts = ["mississippi " * 500, "Missisippi " * 45, "misisippi " * 4, "ÉÉcoles éécoles éécolés Ééécoles " * 2,
             "aaaaaaaa aaaaaaa aaaaaaaaa " * 3, "x" * 300 + " " + "x" * 301 + " " + "x" * 150 + "y" + "x" * 149, None, "",
             "tieaaaa tiebaaa tiecaaa " * 30 + "tiedaaa tiedaaa "]
    texts += [" ".join("".join(rng.choices("ab", k=rng.randint(7, 9))) for _ in range(300))]
    texts += [texts[5], texts[0]]
    documents = spark.createDataFrame([(text, "w", 1) for text in texts], "text string, word string, n int")
    assert {tuple(row) for row in spelling.spelling_variants(documents).collect()} == expected(texts)
    assert spelling.spelling_variants(documents.where("false")).count() == 0


def test_a_very_long_word_takes_memory_in_proportion():
    keys, cuts = spelling.rotations("ab" * 50_000)
    assert len(keys) == len(cuts) == 200_001 and max(map(len, keys)) == 32
