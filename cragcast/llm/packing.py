"""Packing of tokenized documents into training sequences of equal length."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cragcast.llm.common import save
from cragcast.llm.cutting_stock import cutting_patterns

END_OF_DOCUMENT = 1
# A space between two other characters always starts a new token, so texts can be
# encoded word by word unless white space follows white space.
SPACE_RUN = re.compile(r"\s\s")
# The fast coder fails on white space of about a million characters.
LONG_SPACE = re.compile(r"\s{65536}")
# Where byte-level vocabularies of this family split a text before merging bytes.
TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Token bytes by id of a byte-level vocabulary, which spells each byte as one printable character.

    Printable Latin-1 characters stand for themselves; the other bytes follow,
    in order, from character 256.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    spelled = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    return {bytes(map(spelled.__getitem__, token)): number for token, number in vocabulary.items()}


class WordEncoder(dict):
    """Little-endian unsigned 32-bit token ids of texts; remembers those of words that follow a space."""

    def __init__(self, tokenizer_path: str, max_words: int = 500_000):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.max_words = max_words
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.plain = Tokenizer.from_file(tokenizer_path)
        self.plain.encode_special_tokens = True
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        ranks = byte_ranks({token: i for token, i in self.tokenizer.get_vocab().items() if token not in special})
        # The same merges as the tokenizer's own, several times as fast.
        self.coder = tiktoken.Encoding("words", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= 48:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(text) >= 65536 and LONG_SPACE.search(text):
            return array("I", self.plain.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.coder.encode_ordinary(text)).tobytes()

    def ids(self, text: str) -> np.ndarray:
        if SPACE_RUN.search(text):
            return np.frombuffer(self.encode(text), "<u4")
        first, *others = text.split(" ")
        return np.frombuffer(self.encode(first) + b"".join(map(self.__getitem__, others)), "<u4")

    def document_ids(self, text: str) -> np.ndarray:
        """As ``ids``, but added tokens in the text get their own id instead of being spelled out."""
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return self.ids(text)


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, unit: int) -> DataFrame:
    """Cut every document's ids into pieces of ``capacity`` ids and one shorter rest.

    ``size_class`` is the length in units, rounded up; ``task`` and ``task_rank``
    number the pieces of a class within the task that made them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, encoder, seen = TaskContext.get().partitionId(), WordEncoder(tokenizer_path), defaultdict(int)
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class", "task", "task_rank"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.document_ids(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    size = -(-len(piece) // unit)
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), size, task,
                                 seen[size]))
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or
                                             [pa.array([], pa.int64())] * len(names), names)

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size_class long, task long, "
             "task_rank long")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, unit: int = 8) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, ``start`` and ``length`` there, a
    checksum of its ids, the document's token count (end mark included), and its
    ``sequence_id`` and ``offset``.  Lengths are counted in classes of ``unit``
    tokens; column generation turns the histogram of classes into patterns, and
    the pieces of a class, ranked over all tasks, fill the places that the
    patterns have for it.  A null or empty text is one end mark; a repeated row
    is packed again.
    """
    pieces = save(tokenized_pieces(documents, tokenizer_path, capacity, unit))
    counts = save(pieces.groupBy("size_class", "task").count())
    demand = np.zeros(capacity // unit, np.int64)
    for row in counts.groupBy("size_class").agg(F.sum("count").alias("n")).collect():
        demand[row["size_class"] - 1] = row["n"]
    places = _places(cutting_patterns(demand))
    before = Window.partitionBy("size_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("size_class", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    # A few rows per pattern, of which there are at most twice as many as classes.
    layout = F.broadcast(documents.sparkSession.createDataFrame(
        places, "layout_class long, rank_from long, rank_to long, each long, sequence_from long"))
    rank = F.col("first") + F.col("task_rank")
    placed = (pieces.join(firsts, ["size_class", "task"]).withColumn("rank", rank)
              .join(layout, (F.col("size_class") == F.col("layout_class")) & (F.col("rank") >= F.col("rank_from"))
                    & (F.col("rank") < F.col("rank_to")))
              .withColumn("sequence_id", F.expr("sequence_from + (rank - rank_from) div each")))
    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "size_class", "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def _places(patterns: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each class go to which run of sequences, and how many to each."""
    rows, used, sequence = [], defaultdict(int), 0
    for pattern, times in patterns:
        for i in np.flatnonzero(pattern).tolist():
            n = int(pattern[i])
            rows.append((i + 1, used[i], used[i] + n * times, n, sequence))
            used[i] += n * times
        sequence += times
    return rows


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
