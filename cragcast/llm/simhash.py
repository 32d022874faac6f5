"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cragcast.llm.common import reached, save, whole_groups
from cragcast.llm.components import connected_components

HASH_SEED = 42
MAX_DISTANCE = 3


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over word shingles; a bit is set where over half of the hashes set it."""
    words = text.encode().lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(gram, HASH_SEED) for gram in grams], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row; null text counts as empty."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py() or "", shingle_words) for text in batch.column("text")], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("<i8"))],
                                             ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id long, fingerprint long")


def _probes(half: int) -> Column:
    """Table key of one 32-bit half, then the keys in its Hamming ball with one set bit cleared.

    Two halves that differ in one bit meet at the key that lacks it: one stores
    that key, the other probes it, so half of the ball is enough.
    """
    value = F.shiftrightunsigned("fingerprint", 32) if half else F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    bits = F.filter(F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)),
                    lambda bit: value.bitwiseAND(bit) != 0)
    keys = F.concat(F.array(value), F.transform(bits, lambda bit: value - bit))
    return F.transform(keys, lambda key, i: F.struct((key + F.lit(half << 32)).alias("key"), (i > 0).alias("probe")))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints at ``MAX_DISTANCE`` or fewer differing bits.

    With three differing bits, one 32-bit half differs in at most one.  Every
    half is stored in a hash table under its value and looked up at all values
    one bit away.  Members of one table cell are compared in full; each cell
    yields links that join its members' components, not all its pairs.
    """
    cells = (distinct.select("fingerprint", F.explode(F.concat(_probes(0), _probes(1))).alias("at"))
             .select("at.key", "at.probe", "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near(mark, pool):
            return np.bitwise_count((pool ^ mark).view(np.uint64)) <= MAX_DISTANCE

        for cells in whole_groups(batches):
            keys, probes, marks = (cells[name].to_numpy() for name in ("key", "probe", "fingerprint"))
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            size = np.diff(np.append(first, len(keys)))
            pairs = [link for at, n in zip(first[(size > 1) & ~probes[first]], size[(size > 1) & ~probes[first]])
                     for link in reached(np.unique(marks[at:at + n]), near)]
            ends = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return cells.repartition("key").sortWithinPartitions("key", "probe").mapInArrow(compare, "a long, b long")


def simhash_components(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``MAX_DISTANCE`` differing bits.  Equal fingerprints are handled once, so
    copies cost nothing.  Texts without words have fingerprint zero and link
    like any other; null ids are never the smallest unless all are null.
    """
    marked = save(fingerprints(documents, shingle_words))
    distinct = save(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
