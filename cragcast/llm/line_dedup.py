"""Removal of lines that nearly repeat anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragcast.llm.common import reached, save, whole_groups
from cragcast.llm.components import connected_components
from cragcast.llm.words import small_batches

SHINGLE = 8  # characters; shorter ones are shared by unrelated lines of one language
BANDS, BAND_ROWS = 12, 5  # finds over 99 % of the pairs at a similarity of 0.8
_RANDOM = np.random.default_rng(5)
PLACES = _RANDOM.integers(0, 2 ** 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PERMUTATIONS = _RANDOM.integers(0, 2 ** 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str) -> np.ndarray:
    """64-bit hashes of the runs of ``SHINGLE`` characters that start at each character."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    total = np.zeros(max(len(letters) - SHINGLE + 1, 0), np.uint64)
    part = np.empty_like(total)
    for i, place in enumerate(PLACES):
        total += np.multiply(letters[i:i + len(total)], place, out=part)
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def band_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """MinHash signatures cut into bands: the lines long enough to have one, and their keys."""
    ends = np.cumsum([len(line) + 1 for line in lines])
    starts = np.append(0, ends[:-1])
    able = np.flatnonzero(ends - starts > SHINGLE)
    if not len(able):
        return able, np.zeros((0, BANDS), np.uint64)
    hashes = shingles("\n".join([*lines, "\n" * SHINGLE])).astype(np.uint32)
    spans = np.stack([starts[able], ends[able] - SHINGLE], axis=1).ravel()
    keys = np.zeros((len(able), BANDS), np.uint64)
    permuted = np.empty_like(hashes)
    for i, factor in enumerate(PERMUTATIONS):
        lowest = np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), spans)[::2]
        keys[:, i // BAND_ROWS] = (keys[:, i // BAND_ROWS] ^ lowest) * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(31)
    return able, keys + np.arange(BANDS, dtype=np.uint64)


def _hashes(lines: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(line.encode()) for line in lines], np.uint64).view(np.int64)


def _signed(documents: DataFrame, buckets: int) -> DataFrame:
    """One pass over all texts: a row per document with its lines' hashes, and packed band keys by bucket."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            texts = [(text.as_py() or "").split("\n") for text in batch.column("text")]
            flat = [line for lines in texts for line in lines]
            marks = _hashes(flat)
            cuts = np.cumsum([len(lines) for lines in texts])
            rows = [(row, doc, None, part.tobytes(), None) for row, doc, part in
                    zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), np.split(marks, cuts[:-1]))]
            _, once = np.unique(marks, return_index=True)
            able, keys = band_keys([flat[i] for i in once])
            keys, owners = keys.ravel(), np.repeat(marks[once][able], BANDS)
            # Half of a key picks the bucket, the other half is told apart there.
            bucket, keys = keys % np.uint64(1 << 32) % np.uint64(buckets), (keys >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            for b, part in zip(found.tolist(), np.split(order, first[1:])):
                rows.append((None, None, b, owners[part].tobytes(), keys[part].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             ["row", "doc_id", "bucket", "lines", "keys"])

    return documents.select("row", "doc_id", "text").mapInArrow(
        sign, "row long, doc_id long, bucket long, lines binary, keys binary")


def _candidates(signed: DataFrame) -> DataFrame:
    """Sets of different lines that share a band key, as rows ``set``, ``line``; equal sets appear once."""
    def meet(bucket: pa.Table) -> pa.Table:
        keys, lines = (np.frombuffer(b"".join(bucket[name].to_pylist()), kind)
                       for name, kind in (("keys", np.uint32), ("lines", np.int64)))
        order = np.lexsort((lines, keys))
        keys, lines = keys[order], lines[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1]))[:len(keys)]
        keys, lines = keys[new], lines[new]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        size = np.diff(np.append(first, len(keys)))
        mixed = lines.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(30)
        name = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), first) if len(first) else mixed
        several = np.repeat(size > 1, size)
        return pa.table({"set": np.repeat(name, size)[several].view(np.int64), "line": lines[several]})

    return signed.where("bucket is not null").select("bucket", "lines", "keys").groupBy("bucket").applyInArrow(
        meet, "set long, line long").distinct()


def _line_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Text of every wanted line, from the place given by ``row`` and ``at``."""
    places = wanted.groupBy("row").agg(F.collect_list(F.struct("at", "line")).alias("places"))
    return documents.select("row", "text").join(places, "row").withColumn("split", F.split("text", "\n", -1)).select(
        F.explode(F.transform("places", lambda p: F.struct(
            p["line"].alias("line"), F.get("split", p["at"]).alias("text")))).alias("found")).select("found.*")


def _similar(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Links between lines of a set whose shingle sets have at least this Jaccard similarity."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            names, lines = table["set"].to_numpy(), table["line"].to_numpy()
            texts = table["text"].to_pylist()
            ends = np.cumsum([len(text) + 1 for text in texts])
            hashes = shingles("\n".join([*texts, "\n" * SHINGLE]))
            links = []
            for members in np.split(np.arange(len(names)), np.flatnonzero(names[1:] != names[:-1]) + 1):
                own = [_distinct(hashes[ends[i] - len(texts[i]) - 1:ends[i] - SHINGLE]) for i in members]
                links += [(lines[members[a]], lines[members[b]])
                          for a, b in reached(np.arange(len(own)), _jaccard(own, min_similarity))]
            found = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return sets.select("set", "line", "text").repartition("set").sortWithinPartitions("set").mapInArrow(
        verify, "a long, b long")


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _jaccard(own: list[np.ndarray], least: float):
    sizes = np.array([len(part) for part in own])

    def near(member: int, pool: np.ndarray) -> np.ndarray:
        joined = np.concatenate([own[i] for i in pool])
        at = np.minimum(np.searchsorted(own[member], joined), sizes[member] - 1)
        same = np.add.reduceat((own[member][at] == joined).astype(np.int64), np.append(0, np.cumsum(sizes[pool]))[:-1])
        return same >= least * (sizes[member] + sizes[pool] - same)

    return near


def without_repeated_lines(documents: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``documents`` with one line kept of every group of equal or similar lines.

    Adds ``n_lines`` and ``n_removed``; ``text`` loses the removed lines, other
    columns stay.  Lines are similar if their sets of ``SHINGLE``-character runs
    have a Jaccard similarity of ``min_similarity`` or more; groups are closed
    under similarity, and the line of the smallest ``doc_id``, then position,
    stays.  Shorter lines only match equal ones.  Empty lines and null texts stay
    as they are.  A repeated row counts as the same document, not as a copy.
    """
    spark = documents.sparkSession
    # Whole rows travel as one column, so that no name can clash.
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("whole"))
    signed = save(_signed(keyed, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    occurrences = _occurrences(signed)
    first = occurrences.groupBy("line").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    sets = save(_candidates(signed))
    wanted = sets.select("line").distinct().join(first, "line").select("place.row", "place.at", "line")
    links = _similar(sets.join(_line_texts(keyed, wanted), "line"), min_similarity)
    grouped = connected_components(links)
    named = first.join(grouped.withColumnRenamed("node", "line"), "line", "left").where(
        "n > 1 or component is not null").withColumn("component", F.coalesce("component", "line"))
    kept = named.groupBy("component").agg(F.min("place").alias("kept"))
    repeated = save(named.join(kept, "component").select("line", "kept"))
    removed = (occurrences.join(repeated, "line").where("place <> kept")
               .groupBy("place.row").agg(F.collect_set("place.at").alias("gone")))
    lines = F.split("text", "\n", -1)
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(lines, lambda line, i: ~F.array_contains("gone", i)), "\n"))
    return keyed.join(removed, "row", "left").select(
        F.col("whole").withField("text", left).dropFields("n_lines", "n_removed").alias("whole"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed")).select("whole.*", "n_lines", "n_removed")


def _occurrences(signed: DataFrame) -> DataFrame:
    """``line`` and its ``place`` (document, row, position) for every line with text."""
    empty = _hashes([""]).tolist()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(lines, np.int64) for lines in batch.column("lines").to_pylist()]
            sizes = [len(part) for part in parts]
            at = np.concatenate([np.arange(n) for n in sizes]) if sizes else np.zeros(0, np.int64)
            which = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(which), batch.column("row").take(which),
                 pa.array(np.concatenate([*parts, np.zeros(0, np.int64)])), pa.array(at.astype(np.int32))],
                ["doc_id", "row", "line", "at"])

    found = signed.where("row is not null").select("doc_id", "row", "lines").mapInArrow(
        unpack, "doc_id long, row long, line long, at int").where(~F.col("line").isin(empty)).distinct()
    return found.select("line", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "at").alias("place"))
