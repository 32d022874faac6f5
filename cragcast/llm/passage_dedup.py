"""Removal of word passages that occur in an earlier document, by seed and extend.

Every string of ``length`` words has one anchor: its seed of ``seed`` words with the
smallest hash.  Neighbouring strings mostly share their anchor, so a document has
one anchor for several words.  Documents are joined on the anchors that more than
one of them holds.  Around an anchor a match is extended both ways, as far as the
strings with this anchor reach.  Extended stretches that are equal as a whole are
settled by their earliest document; where an anchor has different surroundings, each
way of extending it to the full length is settled by itself.  Overlapping matches
then join to maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragcast.llm.common import save
from cragcast.llm.rolling import SliceHashes
from cragcast.llm.words import small_batches

LAST_ID = 2 ** 63 - 1
STRETCH = "anchor long, digest long, doc long, place long, size int"


def _texts(column: pa.Array) -> list[list[bytes]]:
    """Words of each text, parted by spaces, tabs and line breaks; a null text has none."""
    return [(text or b"").split() for text in column.cast(pa.binary()).to_pylist()]


def _hashes(texts: list[list[bytes]]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, sum(map(len, texts)))


def anchored_stretches(hashes: np.ndarray, offsets: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share their anchor: text number, first start, end, hashes of anchor and stretch."""
    if len(hashes) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    slices = SliceHashes(hashes)
    at = np.arange(len(hashes) - seed + 1)
    seeds = slices(at, at + seed)
    starts = np.arange(len(hashes) - length + 1)
    anchor = starts + np.lib.stride_tricks.sliding_window_view(seeds, length - seed + 1).argmin(axis=1)
    text = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + length <= offsets[text + 1]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new & inside)
    # A run ends where the next begins or where its text has no room for another string.
    ends = np.append(np.flatnonzero(new), len(starts))
    end = np.minimum(ends[np.searchsorted(ends, first, side="right")], offsets[text[first] + 1] - length + 1)
    return text[first], first, end, seeds[anchor[first]], slices(first, end + length - 1)


def _stretches(documents: DataFrame, length: int, seed: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = _texts(batch.column("text"))
            offsets = np.append(0, np.cumsum([len(words) for words in texts], dtype=np.int64))
            text, first, end, anchor, digest = anchored_stretches(_hashes(texts), offsets, length, seed)
            doc, version = (batch.column(name).to_numpy()[text] for name in ("doc", "version"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(doc),
                 pa.array(version << 32 | first - offsets[text]), pa.array((end - first).astype(np.int32))],
                ["anchor", "digest", "doc", "place", "size"])

    return documents.select("doc", "version", "text").mapInArrow(find, STRETCH)


def _extensions(stretches: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """Every string of ``length`` words in the given stretches: ``string`` is its hash, ``step`` its place there."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for words, doc, parts in zip(_texts(batch.column("text")), batch.column("doc"), batch.column("parts")):
                slices = SliceHashes(_hashes([words]))
                anchor, digest, start, size = (parts.values.field(i).to_numpy() for i in range(4))
                row = np.repeat(np.arange(len(size)), size)
                step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                at = start[row] + step
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[row]), pa.array(digest[row]), pa.array(np.full(len(row), doc.as_py())),
                     pa.array(step.astype(np.int32)), pa.array(slices(at, at + length).view(np.int64))],
                    ["anchor", "digest", "doc", "step", "string"])

    parts = stretches.groupBy("doc", F.shiftright("place", 32).alias("version")).agg(F.collect_list(F.struct(
        "anchor", "digest", F.col("place").bitwiseAND(2 ** 32 - 1).alias("start"), "size")).alias("parts"))
    return documents.dropDuplicates(["doc", "version"]).join(parts, ["doc", "version"]).select(
        "doc", "text", "parts").mapInArrow(extend, "anchor long, digest long, doc long, step int, string long")


def without_repeated_passages(documents: DataFrame, length: int = 13, seed: int = 6) -> DataFrame:
    """Remove every word that lies in a string of ``length`` words which a document with a smaller id also has.

    Words are parted by white space and compared as they are.  Strings are judged
    as given, not as left.  Returns per row ``doc_id``, ``n_words``, ``n_removed``,
    ``spans`` (the removed maximal repeats, as first word and number of words),
    ``kept`` (the other words, joined by a space) and ``kept_sha256``.  A null text
    has no words.  Rows that share an id, equal or not, are no copies of each other;
    null ids come after all others.
    """
    if not 0 < seed <= length:
        raise ValueError("seed must be between 1 and length")
    keyed = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"),
                             F.xxhash64("text").bitwiseAND(2 ** 31 - 1).alias("version"))
    stretches = _stretches(keyed, length, seed)
    # Written first, so that the join can split an anchor which very many documents have.
    shared = save(stretches.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                  .where("low < high").select("anchor"))
    met = save(stretches.join(shared, "anchor"))
    earliest = save(met.groupBy("anchor", "digest").agg(
        F.min("doc").alias("first"), F.min_by("place", "doc").alias("place"), F.max("size").alias("size")))
    unlike = earliest.groupBy("anchor").agg((F.min("digest") != F.max("digest")).alias("unlike")).where("unlike")
    strings = save(_extensions(earliest.join(unlike, "anchor").withColumnRenamed("first", "doc"), keyed, length))
    sooner = strings.groupBy("anchor", "string").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where(
        "low < high")
    partly = strings.join(sooner, ["anchor", "string"]).where("low < doc").select("anchor", "digest", "doc", "step")
    whole = met.join(earliest.select("anchor", "digest", "first"), ["anchor", "digest"]).where("first < doc")
    gone = (whole.select("doc", "place", "size")
            .union(met.join(partly, ["anchor", "digest", "doc"]).select("doc", F.col("place") + F.col("step"), F.lit(1)))
            .groupBy("doc", F.shiftright("place", 32).alias("version"))
            .agg(F.collect_list(F.struct(F.col("place").bitwiseAND(2 ** 32 - 1).alias("start"), "size")).alias("gone")))
    return keyed.join(gone, ["doc", "version"], "left").select("doc_id", "text", "gone").mapInArrow(
        _cutter(length), "doc_id long, n_words long, n_removed long, spans array<struct<first: long, words: long>>, "
                         "kept string, kept_sha256 string")


def _cutter(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))
        for batch in small_batches(batches, "text"):
            rows = []
            for doc_id, words, gone in zip(batch.column("doc_id").to_pylist(), _texts(batch.column("text")),
                                           batch.column("gone")):
                edges = np.zeros(len(words) + 1, np.int64)
                if gone.is_valid:
                    start, size = (gone.values.field(i).to_numpy() for i in range(2))
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + size + (length - 1), -1)
                removed = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(removed, prepend=False)).reshape(-1, 2)
                kept = b" ".join(word for word, out in zip(words, removed.tolist()) if not out)
                rows.append((doc_id, len(words), int(removed.sum()),
                             [{"first": a, "words": b - a} for a, b in turns.tolist()], kept.decode(),
                             hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), spans_type, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             ["doc_id", "n_words", "n_removed", "spans", "kept", "kept_sha256"])
    return cut
