"""Shared steps of the corpus operators: tables, intermediate results, text buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cragcast.sources import storage


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back; for results much smaller than the corpus."""
    return storage.save(df, "llm")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, and the n + 1 offsets between them.

    Null texts have no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(ends) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows sorted by their first column so that no key is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        if held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def reached(pool: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the members of ``pool`` that ``near`` connects.

    Searches outward from one member at a time over those not reached yet, so
    every member is found once and a dense group costs little more than its size.
    """
    while len(pool):
        queue, pool = [pool[0]], pool[1:]
        while queue and len(pool):
            member = queue.pop()
            hit = near(member, pool)
            found, pool = pool[hit], pool[~hit]
            queue.extend(found)
            for other in found:
                yield int(member), int(other)
