"""Keep one row per key: the latest version wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__latest_rank"


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column],
                   null_keys: str = "keep") -> DataFrame:
    """Rows ranked first by ``order`` (give descending columns) within each key.

    Spark plans ``row_number() = 1`` as a window group limit, which also runs
    before the shuffle, so every map task sends at most one row per key: a key
    that holds a third of all rows costs no more than any other.

    Rows with a null key are not one group: ``null_keys='keep'`` passes each
    through unchanged (without sending them all to one task), ``'drop'``
    removes them.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    window = Window.partitionBy(*keys).orderBy(*order)
    winners = (df.filter(has_key)
               .withColumn(_RANK, F.row_number().over(window))
               .filter(F.col(_RANK) == 1)
               .drop(_RANK))
    if null_keys == "drop":
        return winners
    if null_keys != "keep":
        raise ValueError(f"null_keys must be 'keep' or 'drop', not {null_keys!r}")
    return winners.unionByName(df.filter(~has_key))


def latest_stored_rows(table: DataFrame, keys: list[str], version: list[str], among: DataFrame | None = None) -> DataFrame:
    """The rows of ``latest_per_key(table, keys, [version desc], null_keys="drop")``, without shuffling them.

    ``table`` must be read from Parquet files, and its rows may be wide: only
    keys, versions and the rows' places in their files are shuffled.  The
    chosen places travel back to the files as bitmaps, one bit per row.
    With ``among`` only keys that it has are kept.
    """
    file, row = F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    places = table.select(*keys, *version, file, row)
    for key in keys:
        places = places.filter(F.col(key).isNotNull())
    if among is not None:
        places = places.join(among.select(*keys), keys, "left_semi")
    chosen = places.groupBy(*keys).agg(F.max(F.struct(*version, "__file", "__row")).alias("at")).select("at.*")
    bucket = F.bitmap_bucket_number("__row").alias("__bucket")
    marks = chosen.groupBy("__file", bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("__row")).alias("__bits"))
    bit = F.bitmap_bit_position("__row")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (table.select("*", file, row).withColumn("__bucket", bucket)
            .join(F.broadcast(marks), ["__file", "__bucket"])
            .filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*table.columns))
