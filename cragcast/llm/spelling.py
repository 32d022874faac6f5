"""Spelling variants of frequent words, found by sorting rotations of all words.

A word ends in a mark and can be turned so that it starts anywhere: ``climb|`` turns to
``mb|cli``.  Two words that differ in one character have a rotation in which that
character comes last, and are equal before it.  If one word has a character more,
its rotation without that last character is a whole rotation of the other.  So
words one edit apart lie side by side once all rotations are sorted.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cragcast.llm.common import save
from cragcast.llm.rolling import FACTORS, SPREAD, SliceHashes

LETTER = r"[A-Za-zÀ-ÿ]"
END = "|"
# Rotations of longer words stand by a 128-bit hash, or a word of n letters would need n * n of them.
WRITTEN = 64
# How a rotation was cut: not at all, by a character equal to the one before it, or by another.
WHOLE, REPEATED, CUT = 0, 1, 2


def word_counts(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Runs of at least ``min_length`` letters that occur ``min_count`` times, with A-Z as a-z, and their number."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))
    return (documents.select(F.explode(runs).alias("run"))
            .groupBy(F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def rotations(word: str) -> tuple[list[str], list[int]]:
    """All rotations of ``word`` and its end mark, whole and without their last character, and how each was cut."""
    size, turned = len(word), word + END + word
    if size <= WRITTEN:
        keys = [turned[i:i + size + 1] for i in range(size + 1)] + [turned[i + 1:i + 1 + size] for i in range(size)]
    else:
        codes = (np.frombuffer(turned.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)) * SPREAD
        codes ^= codes >> np.uint64(31)
        start = np.concatenate([np.arange(size + 1), np.arange(1, size + 1)])
        end = start + np.repeat([size + 1, size], [size + 1, size])
        keys = [f"{a:016x}{b:016x}" for a, b in zip(*(SliceHashes(codes, f)(start, end).tolist() for f in FACTORS))]
    cuts = [CUT if i == 0 or word[i] != word[i - 1] else REPEATED for i in range(size)]
    return keys, [WHOLE] * (size + 1) + cuts


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` that one inserted, deleted or replaced character parts, both ways, each once.

    ``words`` holds different words and their number ``n``; ``near_n`` is that of ``near``.
    """
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                keys, cuts, sizes = [], [], []
                for word in batch.column("word").to_pylist():
                    key, cut = rotations(word)
                    keys += key
                    cuts += cut
                    sizes.append(len(key))
                row = np.repeat(np.arange(len(sizes)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.string()), pa.array(cuts, pa.int8()), batch.column("word").take(pa.array(row)),
                     batch.column("n").take(pa.array(row))], ["rotation", "cut", "word", "n"])

    turned = words.select("word", "n").mapInArrow(rotate, "rotation string, cut byte, word string, n long")
    # Words that share a rotation differ in one character only, so there are never more than there are letters.
    together = turned.withColumn("words", F.count("*").over(Window.partitionBy("rotation"))).where("words > 1")
    groups = together.groupBy("rotation").agg(F.collect_list(F.struct("word", "n", "cut")).alias("group"))
    sides = groups.select(F.explode("group").alias("a"), "group").select("a", F.explode("group").alias("b"))
    # A letter can leave a run of equal letters in several places; only the first of them counts.
    return sides.where("a.word <> b.word and a.cut + b.cut >= 2").select(
        "a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Point rare spellings to the frequent word that they are one edit away from.

    Returns per word (see ``word_counts``) its ``form``: the most frequent near word,
    the first in code-point order of equally frequent ones, if it is ``ratio`` times
    as frequent; ``root``, where forms of forms end; ``n``, ``n_near`` and ``form_n``.
    Null and empty texts have no words; a repeated row counts each time.
    """
    words = save(word_counts(documents, min_length, min_count))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    formed = save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr(f"if(-best.rank >= {ratio} * n, best.near, null)").alias("form"),
        F.expr(f"if(-best.rank >= {ratio} * n, -best.rank, null)").alias("form_n")))
    roots = _ends(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(links: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word until it has none itself; each round doubles the distance.

    Each step leads to a more frequent word, so there are no circles.
    """
    links = save(links)
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = save(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = links.where("moved").limit(1).count()
        links = links.drop("moved")
        if not moved:
            return links
