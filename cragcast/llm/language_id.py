"""Language identification by compression.

A text is compressed once per language with zstandard, each time primed with a
raw-content dictionary of that language; the language whose dictionary gives the
smallest output wins.  Near ties are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"\P{L}+")
UNKNOWN = "und"
# Texts are compressed in blocks, so that the dictionary, not the text's own
# beginning, explains every part of a long text.
BLOCK_BYTES = 4096


def _slices(chars: int, count: int = 4):
    """``chars`` characters in ``count`` slices spread evenly over a text; all of a shorter text."""
    size = chars // count
    gap = (F.length("text") - size) / (count - 1)
    parts = [F.substring(F.col("text"), (gap * i).cast("int") + 1, F.lit(size)) for i in range(count)]
    return F.when(F.length("text") <= chars, F.col("text")).otherwise(F.concat_ws(" ", *parts))


def fit_dictionaries(documents: DataFrame, samples: int = 600, sample_chars: int = 1000) -> dict[str, bytes]:
    """One dictionary of sample text per non-null value of ``lang``.

    A bounded fit: ``samples`` distinct texts per language, chosen by hash, give
    ``sample_chars`` characters each, from all parts of the text.  Languages without
    text get no entry.
    """
    keyed = documents.where("lang is not null and length(text) > 0").select(
        "lang", "text", F.xxhash64("text").alias("pick"))
    # Most texts may share a language: its parts are thinned first, so few rows meet in one task.
    chosen = keyed.select("lang", "pick").distinct()
    for group in (["lang", F.pmod("pick", F.lit(16))], ["lang"]):
        order = Window.partitionBy(*group).orderBy("pick")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= samples).drop("n")
    # At most ``samples`` rows per language: small enough to send to every task.
    rows = (keyed.join(F.broadcast(chosen), ["lang", "pick"])
            .groupBy("lang", "pick").agg(F.min(_slices(sample_chars)).alias("part"))
            .orderBy("lang", "pick").collect())
    parts: dict[str, list[str]] = {}
    for row in rows:
        parts.setdefault(row["lang"], []).append(row["part"])
    return {lang: "".join(map(_letters, texts)).encode() for lang, texts in parts.items()}


def identify(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row of ``documents``.

    ``score`` is the winner's share of a softmax over relative compressed sizes.
    ``accepted`` is false where the runner-up's output is less than ``min_margin``
    larger than the winner's.  Null texts, texts without a letter, and all texts
    when there is no dictionary, get ``und``, score 0 and are not accepted.  Input
    columns of the same names are replaced.
    """
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "accepted": T.BooleanType()}
    kept = documents.drop(*added)
    schema = T.StructType([*kept.schema, *(T.StructField(name, kind) for name, kind in added.items())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(dictionaries)
        coders = [_coder(dictionaries[name]) for name in names]
        for batch in batches:
            found = [_classify(text.as_py(), names, coders, min_margin) for text in batch.column("text")]
            columns = [pa.array([row[i] for row in found], kind)
                       for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return kept.mapInArrow(predict, schema)


def _letters(text: str) -> str:
    """Lower-case words with single spaces around them; digits and symbols say nothing of the language."""
    return f" {NOT_LETTERS.sub(' ', text.lower())} "


def _coder(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)


def _classify(text: str | None, names: list[str], coders: list, min_margin: float) -> tuple[str, float, bool]:
    if not names or not text or not LETTER.search(text):
        return UNKNOWN, 0.0, False
    data = _letters(text).encode()
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = np.array([sum(len(coder.compress(block)) for block in blocks) for coder in coders], float)
    best = int(sizes.argmin())
    excess = sizes / sizes[best] - 1
    rest = np.delete(excess, best)
    return names[best], float(1 / np.exp(-50 * excess).sum()), bool(not len(rest) or rest.min() >= min_margin)
