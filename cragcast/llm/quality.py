"""Quality scores for documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragcast.llm.boosting import TreeEnsemble, fit_trees
from cragcast.llm.common import save

BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t",
    "newline": b"\n",
    "stop": b".",
    "comma": b",",
    "emphasis": b"!?",
    "bar": b"|",
    "markup": b"<>{}[]()=/\\_",
    "symbol": b"#$%&*@^~+",
    "beyond_ascii": bytes(range(128, 256)),
}
WORD_STATISTICS = ("log_bytes", "log_words", "word_bytes", "distinct_words", "longest_word", "repeated_next",
                   "distinct_lines", "line_bytes", "byte_entropy")
STATISTICS = (*BYTE_CLASSES, *WORD_STATISTICS)


def text_statistics(text: bytes, classes: np.ndarray) -> np.ndarray:
    """Shares of the byte classes, then ``WORD_STATISTICS``; zeros for an empty text."""
    if not text:
        return np.zeros(len(STATISTICS))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = counts[counts > 0] / len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    return np.concatenate([classes @ counts / len(text), [
        np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n,
        max(map(len, words), default=0), sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines), len(text) / len(lines), -(share * np.log2(share)).sum()]])


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``statistics`` for every row; a null text counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.zeros((len(BYTE_CLASSES), 256))
        for row, members in zip(classes, BYTE_CLASSES.values()):
            row[list(members)] = 1
        for batch in batches:
            rows = [text_statistics((text.as_py() or "").encode(), classes).tolist() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def fit_quality_model(statistics: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> TreeEnsemble:
    """Fit on labelled documents; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    A bounded fit: at most ``max_rows`` labelled documents, chosen by hash of
    their id, reach the driver, as numbers only.  Null labels are ignored;
    documents labelled several times take the majority, ties count as 1.
    """
    votes = labels.where("quality is not null").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("int").alias("quality"))
    sample = (statistics.join(votes, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_rows).select("statistics", "quality").toArrow())
    rows = np.array(sample["statistics"].to_pylist(), float).reshape(len(sample), len(STATISTICS))
    return fit_trees(rows, np.asarray(sample["quality"], float))


def score_quality(statistics: DataFrame, model: TreeEnsemble, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (chance of label 1) and ``predicted`` to every row of ``statistics``."""
    @F.pandas_udf("double")
    def score(column):
        return pd.Series(model.probability(np.stack(column.to_numpy())))

    return statistics.withColumn("score", score("statistics")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels`` and score all ``documents``: ``doc_id``, ``score``, ``predicted``.

    Texts are read once; every row gets a score, empty and null texts included.
    """
    statistics = save(document_statistics(documents))
    return score_quality(statistics, fit_quality_model(statistics, labels)).drop("statistics")
