"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragcast.llm.common import save
from cragcast.llm.components import connected_components

FAN_OUT = 4
# Blocks are compared in pairs of groups: at least so many groups keep all cores
# busy, and at most so many blocks in one (about 1 MB each) fit into a task's memory.
LEAST_GROUPS, BLOCKS_PER_GROUP = 16, 64


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_components(vectors: DataFrame, min_cosine: float = 0.9, leading: int = 8,
                      block_rows: int = 4096, sample: int = 20_000) -> DataFrame:
    """Links between the rows of ``vectors`` (``vec_id``, ``embedding``) with at least ``min_cosine``.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (it is that
    row).  Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing.  A shorter vector counts as padded with zeros.
    Equal vectors are joined once and counted as often as they occur.
    """
    rows = vectors.select("vec_id", F.when(_usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    distinct = save(rows.where("embedding is not null").groupBy("embedding")
                    .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                    .withColumn("node", F.monotonically_increasing_id()))
    found = save(_joined(_grid_blocks(distinct, min_cosine, leading, block_rows, sample), min_cosine))
    linked = connected_components(found.where("other is not null").select("node", "other"))
    counted = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (distinct.join(counted, "node", "left").join(linked, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
            "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as 32-bit floats, one row each, filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width), np.float32)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision, one row each."""
    rows = vectors.astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)  # keeps the squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _grid_blocks(distinct: DataFrame, min_cosine: float, leading: int, block_rows: int, sample: int) -> DataFrame:
    """Vectors sorted by grid cell and cut into blocks: one row per block with its bounding box.

    Cells have the side of the largest distance that a link allows, on the
    leading principal directions.  These are fitted on at most ``sample`` vectors.
    """
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    fitted = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).toArrow()
    fitted = _unit(_padded(fitted["embedding"].combine_chunks(), width)) if len(fitted) else np.eye(1, width)
    basis = np.linalg.eigh(fitted.T @ fitted)[1][:, ::-1][:, :leading]
    side = math.sqrt(2 - 2 * min_cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_unit(_padded(batch.column("embedding"), width)) @ basis / side).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))],
                                             ["node", "copies", "embedding", "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= block_rows:
                table = pa.Table.from_batches(held).combine_chunks()
                yield block(table.slice(0, block_rows))
                held = table.slice(block_rows).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    def block(table: pa.Table) -> pa.RecordBatch:
        vectors = _padded(table["embedding"].combine_chunks(), width)
        near = _unit(vectors) @ basis
        return pa.RecordBatch.from_pylist([{
            "lows": near.min(axis=0).tolist(), "highs": near.max(axis=0).tolist(), "vectors": vectors.tobytes(),
            "nodes": table["node"].to_numpy().tobytes(), "copies": table["copies"].to_numpy().tobytes()}])

    placed = distinct.select("node", "copies", "embedding").mapInArrow(
        place, "node long, copies long, embedding array<float>, cell array<int>")
    blocks = placed.repartitionByRange("cell", "node").sortWithinPartitions("cell", "node").mapInArrow(
        cut, "lows array<double>, highs array<double>, vectors binary, nodes binary, copies binary")
    return save(blocks.withColumn("block", F.monotonically_increasing_id()))


def _joined(blocks: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the blocks that can hold links.

    Rows with ``other`` are links that connect what the two blocks link; rows
    without it give a node's number of linked vectors there.  A block can be near
    most others, so blocks are not shuffled once per pair: each task reads two
    groups of blocks from their files.
    """
    near = _near_blocks(blocks.select("block", "lows", "highs"), 2 - 2 * min_cosine + 1e-9)
    count = blocks.count()
    parts = max(min(count, LEAST_GROUPS), -(-count // BLOCKS_PER_GROUP), 1)
    left, right = (blocks.coalesce(parts).select(*(F.col(c).alias(f"{c}_{side}")
                                                   for c in ("block", "vectors", "nodes", "copies"))) for side in "ab")
    partners = near.groupBy("block_a").agg(F.collect_list("block_b").alias("partners"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                row = {name: batch.column(name)[pair].as_py() for name in batch.schema.names}
                found = _compare_blocks(row, min_cosine)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["node", "other", "links"])

    return (left.join(F.broadcast(partners), "block_a")
            .join(right.hint("shuffle_replicate_nl"), F.array_contains("partners", F.col("block_b"))).drop("partners")
            .mapInArrow(compare, "node long, other long, links long"))


def _near_blocks(boxes: DataFrame, most: float) -> DataFrame:
    """Pairs of blocks whose boxes are close enough, found by recursion over sequence intervals.

    A pair of intervals is split into pairs of their parts only if the boxes
    around both are within the distance.
    """
    ranked = save(boxes.withColumn("at", F.row_number().over(Window.orderBy("block")) - 1))
    levels, count = [ranked.select("at", "lows", "highs")], ranked.count()
    while count > FAN_OUT:
        sides = range(len(ranked.first()["lows"]))
        levels.append(levels[-1].groupBy((F.col("at") / FAN_OUT).cast("int").alias("at")).agg(
            F.array(*(F.min(F.col("lows")[i]) for i in sides)).alias("lows"),
            F.array(*(F.max(F.col("highs")[i]) for i in sides)).alias("highs")))
        count = -(-count // FAN_OUT)
    apart = F.zip_with(F.zip_with("lows_a", "highs_b", lambda x, y: x - y),
                       F.zip_with("lows_b", "highs_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    close = F.aggregate(apart, F.lit(0.0), lambda total, gap: total + gap * gap) <= most
    top = F.array(*(F.lit(i) for i in range(max(count, 1))))
    pairs = boxes.sparkSession.range(1).select(F.explode(top).alias("at_a"), F.lit(top).alias("t")).select(
        "at_a", F.explode("t").alias("at_b")).where("at_a <= at_b")
    for depth, level in enumerate(reversed(levels)):
        if depth:
            parts = F.array(*(F.lit(i) for i in range(FAN_OUT)))
            pairs = (pairs.withColumn("i", F.explode(parts)).withColumn("j", F.explode(parts))
                     .select((F.col("at_a") * FAN_OUT + F.col("i")).alias("at_a"),
                             (F.col("at_b") * FAN_OUT + F.col("j")).alias("at_b")).where("at_a <= at_b"))
        sides = [level.select(*(F.col(c).alias(f"{c}_{side}") for c in ("at", "lows", "highs"))) for side in "ab"]
        pairs = save(pairs.join(sides[0], "at_a").join(sides[1], "at_b").where(close).select("at_a", "at_b"))
    names = [ranked.select(F.col("at").alias(f"at_{side}"), F.col("block").alias(f"block_{side}")) for side in "ab"]
    return pairs.join(names[0], "at_a").join(names[1], "at_b").select("block_a", "block_b")


def _compare_blocks(row: dict, min_cosine: float) -> tuple[list, list, list]:
    nodes, copies = ([np.frombuffer(row[f"{name}_{side}"], np.int64) for side in "ab"] for name in ("nodes", "copies"))
    left, right = (_unit(np.frombuffer(row[f"vectors_{side}"], np.float32).reshape(len(n), -1)) for side, n in zip("ab", nodes))
    hits = np.concatenate([left[i:i + 512] @ right.T >= min_cosine for i in range(0, len(left), 512)])
    same = row["block_a"] == row["block_b"]
    if same:
        np.fill_diagonal(hits, False)
    ends = [(a, b, None) for a, b in _spanning(hits, nodes)]
    for side, count in ((0, hits @ copies[1]), (1, copies[0] @ hits))[:1 if same else 2]:
        ends += [(int(nodes[side][i]), None, int(count[i])) for i in np.flatnonzero(count)]
    return tuple(zip(*ends)) if ends else ([], [], [])


def _spanning(hits: np.ndarray, nodes: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the rows and columns that ``hits`` connects, each reached once."""
    pools = [hits.any(axis=1), hits.any(axis=0)]
    for first in np.flatnonzero(pools[0]):
        if not pools[0][first]:
            continue
        pools[0][first] = False
        queue = [(0, first)]
        while queue:
            side, at = queue.pop()
            found = np.flatnonzero((hits[:, at] if side else hits[at]) & pools[1 - side])
            pools[1 - side][found] = False
            for other in found:
                yield int(nodes[side][at]), int(nodes[1 - side][other])
                queue.append((1 - side, other))
