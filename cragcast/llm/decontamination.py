"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark items become TF-IDF vectors with word frequencies of the whole corpus.
A randomised SVD gives the directions that span them.  Windows of every document
are projected on these and compared by cosine.  Paraphrases whose new words
outweigh the old ones point elsewhere, so stretches that share enough of an
item's rarest words are taken as well.  Both are verified word by word, so that
paraphrases count and chance resemblance does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragcast.llm.words import small_batches, words_of

FEATURES = 1 << 18
WINDOWS = (24, 48)  # words; every passage fills most of one of them, or is mostly inside it
PASSAGE_WORDS = 60
LEAK = "doc_id long, item_id long, same_words double, has_answer boolean"


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every word feature, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(FEATURES, np.int64), 0
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text"))
            seen = np.sort(words.text * FEATURES + _features(words.hashes))
            seen = seen[np.append(True, seen[1:] != seen[:-1])[:len(seen)]]
            total += np.bincount(seen & (FEATURES - 1), minlength=FEATURES)
            texts += batch.num_rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(total[found], texts))],
                                         ["feature", "documents"])

    counts = documents.select("text").mapInArrow(count, "feature long, documents long").groupBy("feature").agg(
        F.sum("documents").alias("n")).toArrow()
    feature, n = (counts[name].to_numpy() for name in ("feature", "n"))
    frequency = np.zeros(FEATURES)
    frequency[feature[feature >= 0]] = n[feature >= 0]
    return np.log((1 + n[feature < 0].sum()) / (1 + frequency)) + 0.01


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FEATURES - 1)).astype(np.int64)


def latent_directions(items: DataFrame, weights: np.ndarray, known: np.ndarray, rank: int,
                      rounds: int = 2) -> np.ndarray:
    """Orthonormal directions (known features x rank) that span the items' TF-IDF vectors best.

    ``known`` lists the features that occur in the items, sorted.  Randomised SVD
    by subspace iteration: each round sends the current directions to the items'
    partitions and adds up their products.
    """
    directions = np.random.default_rng(11).standard_normal((len(known), rank))
    for _ in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(known), rank))
            for batch in batches:
                words = words_of(batch.column("text"))
                feature = _features(words.hashes)
                at, weight = np.searchsorted(known, feature), weights[feature]
                scores = np.zeros((batch.num_rows, rank))
                np.add.at(scores, words.text, directions[at] * weight[:, None])
                squares = np.bincount(words.text, weight ** 2, batch.num_rows) + 1e-9
                np.add.at(total, at, (scores / squares[:, None])[words.text] * weight[:, None])
            found = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(list(total[found]), pa.list_(pa.float64()))],
                                             ["at", "row"])

        sums = F.array(*(F.sum(F.col("row")[i]) for i in range(rank))).alias("row")
        product = items.mapInArrow(multiply, "at long, row array<double>").groupBy("at").agg(sums).toArrow()
        directions = np.zeros((len(known), rank))
        if len(product):
            directions[product["at"].to_numpy()] = np.array(product["row"].to_pylist())
            directions = np.linalg.qr(directions)[0]
    return directions


@dataclass(frozen=True)
class Item:
    item_id: int
    words: np.ndarray
    answer: np.ndarray


def _items(rows: list[dict]) -> list[Item]:
    """Words of each item; its last sentence is the answer."""
    found = []
    for row in rows:
        words = words_of(pa.array([row["text"]])).hashes
        if len(words):
            sentences = (words_of(pa.array([part])).hashes for part in re.split(r"[.!?]\s", row["text"]))
            found.append(Item(row["item_id"], words, [part for part in sentences if len(part)][-1]))
    return found


def _latent_passages(items: list[Item], rows: DataFrame, weights: np.ndarray,
                     min_captured: float = 0.7) -> tuple[np.ndarray, ...]:
    """Known features, weighted directions with a zero row, and unit latent vectors of all passages with their items.

    Starts with few directions and doubles them until they keep ``min_captured``
    of every passage's norm; as many directions as passages keep all.
    """
    passages = [(i, _features(item.words[at:at + PASSAGE_WORDS])) for i, item in enumerate(items)
                for at in range(0, max(len(item.words) - PASSAGE_WORDS // 4, 1), 3 * PASSAGE_WORDS // 4)]
    known = np.unique(np.concatenate([_features(item.words) for item in items]))
    full = np.zeros((len(passages), len(known)), np.float32)
    for row, (_, feature) in zip(full, passages):
        np.add.at(row, np.searchsorted(known, feature), weights[feature])
    norms, rank = np.linalg.norm(full, axis=1), 64
    while True:
        rank = min(rank, len(passages), len(known))
        directions = latent_directions(rows, weights, known, rank)
        latent = full @ directions
        kept = np.linalg.norm(latent, axis=1)
        if rank == min(len(passages), len(known)) or (kept >= min_captured * norms).all():
            latent /= np.maximum(kept, 1e-9)[:, None]
            weighted = np.vstack([weights[known, None] * directions, np.zeros((1, rank))])
            return (known, weighted.astype(np.float32), latent.astype(np.float32),
                    np.array([i for i, _ in passages]))
        rank *= 2


@dataclass(frozen=True)
class RareWords:
    """The rarest words of all items, sorted by hash, with their items; per item how many must meet, and how near."""
    hashes: np.ndarray
    owner: np.ndarray
    need: np.ndarray
    reach: np.ndarray
    listed: np.ndarray


def _rare_words(items: list[Item], weights: np.ndarray, least: float, min_words: int) -> RareWords:
    """Words of which any text that holds the share ``least`` of an item has at least ``need``.

    Such a text lacks at most n - t of an item's n words, so it has ``need`` of
    any n - t + ``need``; the rarest ones seldom meet by chance.  Items of fewer
    than ``min_words`` words need all of theirs side by side.
    """
    hashes, need, reach = [], [], []
    for item in items:
        count = len(item.words)
        short = count < min_words
        lacking = 0 if short else count - int(np.ceil(least * count - 1e-9))
        need.append(count if short else min(max(2, count // 12), count - lacking))
        reach.append(count if short else 2 * count)
        rarest = np.argsort(-weights[_features(item.words)], kind="stable")[:lacking + need[-1]]
        hashes.append(np.unique(item.words[rarest]))
    owner = np.repeat(np.arange(len(items)), [len(part) for part in hashes])
    hashes = np.concatenate(hashes)
    order, listed = np.argsort(hashes, kind="stable"), np.zeros(FEATURES, bool)
    listed[_features(hashes)] = True
    return RareWords(hashes[order], owner[order], np.array(need), np.array(reach), listed)


def _sharing(words, rare: RareWords) -> Iterator[tuple[int, int, int, int]]:
    """Stretches with enough rare words of an item: a word inside, first word, end, item.

    Each covers all stretches of the item's reach around the words that met.
    """
    at = np.flatnonzero(rare.listed[_features(words.hashes)])
    low, high = (np.searchsorted(rare.hashes, words.hashes[at], side) for side in ("left", "right"))
    times = high - low
    entry = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
    at, item = np.repeat(at, times), rare.owner[entry]
    order = np.argsort(item, kind="stable")
    at, item = at[order], item[order]
    last = np.arange(len(at)) + rare.need[item] - 1
    begin = np.flatnonzero(last < len(at))
    last = last[begin]
    met = ((item[last] == item[begin]) & (words.text[at[last]] == words.text[at[begin]])
           & (at[last] - at[begin] < rare.reach[item[begin]]))
    first, last, item = at[begin[met]], at[last[met]], item[begin[met]]
    reach = rare.reach[item]
    yield from zip(first.tolist(), (last - reach + 1).tolist(), (first + reach).tolist(), item.tolist())


def word_places(words: np.ndarray) -> dict[int, int]:
    """The places of every word, as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], count: int, right: np.ndarray, least: int = 0) -> int:
    """Length of the longest common subsequence of ``right`` and the ``count`` words at ``places``.

    Takes one machine addition per shared word; 0 if there are fewer than ``least`` of these.
    """
    shared = [places[word] for word in right.tolist() if word in places]
    if len(shared) < least:
        return 0
    row = full = (1 << count) - 1
    for bits in shared:
        match = row & bits
        row = (row + match | row - match) & full
    return count - row.bit_count()


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.flatnonzero(words[:max(len(words) - len(phrase) + 1, 0)] == phrase[0])
    return any((words[i:i + len(phrase)] == phrase).all() for i in starts)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, min_cosine: float = 0.5,
                    min_same: float = 0.8, min_same_with_answer: float = 0.6, min_words: int = 8,
                    block_items: int = 500) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``, ``item_id``, ``same_words``, ``has_answer``.

    A document holds an item if their longest common subsequence covers
    ``min_same`` of the item's words within a stretch of the document, or
    ``min_same_with_answer`` of them if the item's last sentence is there word
    for word.  No such stretch of up to twice the item's length is missed.  Items are searched in blocks of ``block_items``, each against all
    documents.  Items of fewer than ``min_words`` words match only as whole
    phrases, word for word.  Null texts and texts without words match nothing.
    """
    weights = inverse_frequencies(documents)
    questions = benchmark.select("item_id", "text").where("text is not null")
    rows, found = questions.toLocalIterator(), None
    while block := [row.asDict() for row in islice(rows, block_items)]:
        if items := _items(block):
            part = _searched(documents, items, block, weights, min_cosine, min_same, min_same_with_answer,
                             min_words)
            found = found.union(part) if found else part
    return found if found else documents.sparkSession.createDataFrame([], LEAK)


def _searched(documents: DataFrame, items: list[Item], block: list[dict], weights: np.ndarray, min_cosine: float,
              min_same: float, min_same_with_answer: float, min_words: int) -> DataFrame:
    rows = documents.sparkSession.createDataFrame(block, "item_id long, text string")
    known, weighted, latent, owner = _latent_passages(items, rows, weights)
    place = np.full(FEATURES, -1, np.int32)
    place[known] = np.arange(len(known))
    rare = (weights ** 2).astype(np.float32)
    least = min(min_same, min_same_with_answer)
    shared = _rare_words(items, weights, least, min_words)

    def projected(words) -> Iterator[tuple[int, int, int, int]]:
        for start, width, passage in _candidates(words, rare, place, weighted, latent, min_cosine):
            item = int(owner[passage])
            size = len(items[item].words)
            yield start, start - size, start + width + size, item

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [word_places(item.words) for item in items]
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text"))
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            for inside, first, end, item in chain(projected(words), _sharing(words, shared)):
                text, wanted = int(words.text[inside]), items[item]
                if best.get((text, item), (0.0,))[0] >= 1:
                    continue
                own = words.of(text)
                near = words.hashes[max(own.start, first):min(own.stop, end)]
                count = len(wanted.words)
                if count < min_words:
                    if _holds(near, wanted.words):
                        best[text, item] = 1.0, True
                    continue
                same = common_subsequence(places[item], count, near, int(least * count)) / count
                if same < least:
                    continue
                answered = _holds(near, wanted.answer)
                if same >= (min_same_with_answer if answered else min_same):
                    best[text, item] = max(best.get((text, item), (0.0, False)), (same, answered))
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[text], items[item].item_id, *how) for (text, item), how in best.items()]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             ["doc_id", "item_id", "same_words", "has_answer"])

    return documents.select("doc_id", "text").mapInArrow(search, LEAK)


def _candidates(words, rare, place, weighted, latent, min_cosine) -> Iterator[tuple[int, int, int]]:
    """Windows (first word, width) whose projection points along an item's.

    A window can only come close if words of the items make up enough of its
    norm, which sums over words tell before anything is projected.
    """
    if not len(words.hashes) or not len(latent):
        return
    feature = _features(words.hashes)
    at, weight = place[feature], rare[feature]
    norms = np.append(0, np.cumsum(weight, dtype=float))
    shares = np.append(0, np.cumsum(np.where(at >= 0, weight, 0), dtype=float))
    first = np.searchsorted(words.text, words.text)
    inside, stop = np.arange(len(at)) - first, np.searchsorted(words.text, words.text, side="right")
    for width in WINDOWS:
        starts = np.flatnonzero(inside % (width // 3) == 0)
        ends = np.minimum(starts + width, stop[starts])
        norm, share = norms[ends] - norms[starts], shares[ends] - shares[starts]
        close = np.flatnonzero(share >= min_cosine ** 2 * norm)
        for part in np.array_split(close, len(close) // 4096 + 1):
            words_in = np.where(np.arange(width) < (ends - starts)[part, None], at.take(
                starts[part, None] + np.arange(width), mode="clip"), -1)
            words_in = -np.sort(-words_in, axis=1)  # known words first; -1 points at the zero row at the end
            seen = np.zeros((len(part), weighted.shape[1]), np.float32)
            for column in words_in.T[:int((words_in >= 0).sum(axis=1).max(initial=0))]:
                seen += weighted[column]
            cosine = seen @ latent.T / np.sqrt(norm[part])[:, None]
            for window, passage in zip(*np.nonzero(cosine >= min_cosine)):
                yield int(starts[part[window]]), width, int(passage)
