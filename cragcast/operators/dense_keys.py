"""Dense surrogate keys 1..N in a total order, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` would move every row into one task.  This
operator instead range-partitions and sorts the rows, tags each row with its
partition and position (``monotonically_increasing_id`` packs both), saves
that result in the shared checkpoint folder so that retries see identical tags,
counts the rows of each partition, and adds the running count of the earlier
partitions.  The count table has one row per partition, so broadcasting it
is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragcast.sources.storage import save

_TAG = "__row_tag"
_PART = "__part"
_OFFSET = "__offset"
_LOW_BITS = (1 << 33) - 1


def with_dense_key(df: DataFrame, order: list[Column], name: str,
                   key_type: str = "int", partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows 1..N by ``order``.

    ``order`` must be a total order (ties get an arbitrary but fixed order).
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # As Parquet, rows take far less room than in a checkpoint, and counting them reads only the tags.
    tagged = save(ranged.sortWithinPartitions(*order).withColumn(_TAG, F.monotonically_increasing_id()), "keys")
    counts = (tagged.groupBy(F.shiftright(F.col(_TAG), 33).alias(_PART))
              .agg(F.count(F.lit(1)).alias("n")))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("n").over(running), F.lit(0)).alias(_OFFSET))
    keyed = (tagged.join(F.broadcast(offsets), F.shiftright(F.col(_TAG), 33) == F.col(_PART))
             .withColumn(name, (F.col(_OFFSET) + (F.col(_TAG).bitwiseAND(F.lit(_LOW_BITS))) + 1)
                         .cast(key_type)))
    return keyed.drop(_TAG, _PART, _OFFSET)
