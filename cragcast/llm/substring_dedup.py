"""Removal of long byte strings that occur earlier in a corpus, by suffix sorting.

The start positions of all strings of ``length`` bytes are dealt into suffix
buckets by content: a string belongs to the bucket of its 32-byte piece with the
smallest hash, so equal strings meet in one bucket whatever surrounds them.  A
document sends each bucket one stretch of text that holds all its strings there.
Equal stretches are settled by digest; different ones that share their piece are
sorted as suffixes, in groups of bounded size.  Where a piece needs several groups,
the earliest start of each string is found over all of them by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragcast.llm.common import save, text_buffer, whole_groups
from cragcast.llm.suffixes import PERIOD, suffix_order
from cragcast.llm.words import small_batches

PIECE = 32
FACTORS = np.random.default_rng(3).integers(0, 2 ** 63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
NAMES = ("piece", "digest", "doc", "version", "start", "size")
KINDS = (np.uint64, np.uint64, np.int64, np.int32, np.int32, np.int32)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts whose strings share their smallest piece: text number, first, end, hash of the piece."""
    none = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64))
    if len(data) < length:
        return none
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    count = len(data) - PIECE + 1
    hashes = sum(words[8 * i:8 * i + count] * FACTORS[i] ^ (words[8 * i:8 * i + count] >> np.uint64(23 + i))
                 for i in range(PIECE // 8))
    hashes ^= hashes >> np.uint64(32)
    hashes *= FACTORS[4]
    place = np.uint64((1 << int(count).bit_length()) - 1)
    lowest = hashes & ~place | np.arange(count, dtype=np.uint64)
    width, done = length - PIECE + 1, 1
    while done < width:  # smallest of ever wider windows; the leftmost of equal pieces
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    begins, ends = offsets[:-1], offsets[1:] - length + 1
    able = np.flatnonzero(ends > begins)
    change = np.append(True, lowest[1:] != lowest[:-1])
    change[begins[able]] = True
    first = np.flatnonzero(change)
    text = np.searchsorted(offsets, first, side="right") - 1
    inside = first < ends[text]
    first, text = first[inside], text[inside]
    if not len(first):
        return none
    end = np.minimum(np.append(first[1:], len(data)), ends[text])
    return text, first, end, hashes[(lowest[first] & place).astype(np.int64)]


def _dealt(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """Stretches of all texts, packed by suffix bucket."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            data, offsets = text_buffer(batch.column("text"))
            text, first, end, piece = stretches(data, offsets, length)
            raw = data.tobytes()
            digest = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in
                                  zip(first.tolist(), (end + length - 1).tolist())), np.uint64, len(first))
            doc, version = (batch.column(name).to_numpy()[text] for name in ("doc", "version"))
            columns = [piece, digest, doc, version, (first - offsets[text]).astype(np.int32),
                       (end - first).astype(np.int32)]
            bucket = (piece >> np.uint64(8)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            found, cut = np.unique(bucket[order], return_index=True)
            packed = [[column[part].tobytes() for column in columns] for part in np.split(order, cut[1:])] \
                if len(found) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64)), *(pa.array([row[i] for row in packed], pa.binary())
                                                     for i in range(len(NAMES)))], ["bucket", *NAMES])

    return documents.select("doc", "version", "text").mapInArrow(
        deal, "bucket long, " + ", ".join(f"{name} binary" for name in NAMES))


def _settle(bucket: pa.Table) -> pa.Table:
    """Stretches with an equal one before them are repeats; one of each kind stays.

    Of the stretches that stay, those that share their piece with a different
    one keep it in ``piece``: parts of them may still be equal.
    """
    piece, digest, doc, version, start, size = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), kind) for name, kind in zip(NAMES, KINDS))
    order = np.lexsort((start, version, doc, digest, piece))
    piece, digest = piece[order], digest[order]
    new_piece = np.append(True, piece[1:] != piece[:-1])[:len(piece)]
    new = new_piece | np.append(True, digest[1:] != digest[:-1])[:len(piece)]
    kinds = np.add.reduceat(new.astype(int), np.flatnonzero(new_piece)) if len(piece) else np.zeros(0, int)
    shared = new & np.repeat(kinds > 1, np.diff(np.append(np.flatnonzero(new_piece), len(piece))))
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    # A repeated row sends the same place twice; that is no copy.
    elsewhere = np.any([column[order] != column[order[first]] for column in (doc, version, start)], axis=0)
    told = elsewhere | shared
    order = order[told]
    return pa.table({"piece": pa.array(piece[told].view(np.int64), mask=~shared[told]), "doc": doc[order],
                     "version": version[order], "start": start[order], "size": size[order]})


def grouped(stretch: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """Add the ``group`` that a stretch is sorted in, and whether its piece is ``split`` over several.

    Groups hold about ``group_bytes`` of text at most; a document's stretches of a piece stay together.
    """
    # At most one row per ``group_bytes`` of text.
    crowded = F.broadcast(stretch.groupBy("piece").agg(F.sum(F.col("size") + (length - 1)).alias("bytes"))
                          .where(F.col("bytes") > group_bytes)
                          .select("piece", F.ceil(F.col("bytes") * 2 / group_bytes).alias("groups")))
    part = F.pmod(F.xxhash64("doc", "version"), "groups")
    return (stretch.join(crowded, "piece", "left").withColumn("split", F.col("groups").isNotNull())
            .withColumn("group", F.when(F.col("split"), F.xxhash64("piece", part)).otherwise(F.col("piece")))
            .drop("groups"))


def _sorted_apart(stretch: DataFrame, length: int) -> DataFrame:
    """Strings of different stretches of a group that equal an earlier one there.

    Where the piece is split, also the first of each string, with its digest in ``string``.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            sizes, doc, version, start = (table[name].to_numpy() for name in ("size", "doc", "version", "start"))
            spans = table["span"].combine_chunks()
            data, offsets = text_buffer(spans)
            data = np.append(data, np.zeros(length + 2 * PERIOD, np.uint8))
            which = np.repeat(np.arange(len(sizes)), sizes)
            step = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = offsets[which] + step
            order = suffix_order(data, at, length)
            owner = np.searchsorted(offsets, order, side="right") - 1
            strings = np.lib.stride_tricks.sliding_window_view(data, length)
            new = np.append(True, _differ(strings, order))
            age = np.empty(len(order), np.int64)
            place = start[owner] + order - offsets[owner]
            age[np.lexsort((place, version[owner], doc[owner]))] = np.arange(len(order))
            oldest = np.minimum.reduceat(age, np.flatnonzero(new))[np.cumsum(new) - 1]
            split = table["split"].to_numpy()[owner]
            told = np.flatnonzero((age > oldest) | split)
            string = [xxhash.xxh3_128_digest(data[at:at + length]) if first else None
                      for at, first in zip(order[told].tolist(), (age == oldest)[told].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[owner[told]]), pa.array(version[owner[told]]), pa.array(place[told].astype(np.int32)),
                 pa.array(string, pa.binary())], ["doc", "version", "start", "string"])

    return stretch.repartition("group").sortWithinPartitions("group").mapInArrow(
        sort, "doc long, version int, start int, string binary")


def _differ(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each string but the first differs from the one sorted before it."""
    parts = [(strings[order[i:i + 8192]] != strings[order[i - 1:i + 8191][:len(order) - i]]).any(axis=1)
             for i in range(1, len(order), 8192)]
    return np.concatenate([np.zeros(0, bool), *parts])


def without_repeated_strings(documents: DataFrame, length: int = 100, buckets_per_partition: int = 4,
                             group_bytes: int = 1 << 20) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or in the same one
    further ahead.  Texts are UTF-8 bytes and judged as given, not as left.
    Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    removed runs), ``kept`` (the remaining bytes) and ``kept_sha256``.  A null
    text is empty.  A repeated row counts as the same document, not as a copy;
    different texts under one id follow each other in a fixed order; null ids
    come last.  About ``group_bytes`` of text are sorted at a time.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    spark = documents.sparkSession
    keyed = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc"),
                             F.xxhash64("text").bitwiseAND(0x7FFFFFFF).cast("int").alias("version"))
    buckets = buckets_per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    settled = save(_dealt(keyed, length, buckets)
                   .groupBy("bucket").applyInArrow(_settle, "piece long, doc long, version int, start int, size int")
                   .distinct())
    unclear = grouped(settled.where("piece is not null"), length, group_bytes).groupBy("doc", "version").agg(
        F.collect_list(F.struct("group", "split", "start", "size")).alias("parts"))
    spans = (keyed.select("doc", "version", "text").join(unclear, ["doc", "version"])
             .dropDuplicates(["doc", "version"]).withColumn("bytes", F.col("text").cast("binary"))
             .select("doc", "version", F.explode(F.transform("parts", lambda p: F.struct(
                 p["group"].alias("group"), p["split"].alias("split"), p["start"].alias("start"), p["size"].alias("size"),
                 F.substring("bytes", p["start"] + 1, p["size"] + (length - 1)).alias("span")))).alias("s"))
             .select("s.group", "s.split", "doc", "version", "s.start", "s.size", "s.span"))
    late = save(_sorted_apart(spans, length))
    # Firsts of their groups count as repeats, but for the earliest of all, which is taken back.
    earliest = late.where("string is not null").groupBy("string").agg(
        F.min(F.struct("doc", "version", "start")).alias("first")).select("first.*")
    repeats = (settled.where("piece is null").selectExpr("doc", "version", "start", "size", "1 as times")
               .union(late.selectExpr("doc", "version", "start", "1", "1"))
               .union(earliest.selectExpr("doc", "version", "start", "1", "-1")))
    gone = repeats.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "size", "times")).alias("gone"))
    return keyed.join(gone, ["doc", "version"], "left").select("doc_id", "text", "gone").mapInArrow(
        _cutter(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def _cutter(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, gone in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                          batch.column("gone")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)  # of runs of repeated starts
                if gone.is_valid:
                    start, size, times = (gone.values.field(i).to_numpy() for i in range(3))
                    np.add.at(edges, start, times)
                    np.add.at(edges, start + size, -times)
                repeats = np.append(np.zeros(length, np.int64), np.cumsum(np.cumsum(edges[:-1]) > 0))
                removed = repeats[length:] > repeats[:-length]
                kept = data[~removed].tobytes()
                runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                rows.append((doc_id, len(data), int(removed.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
    return cut
