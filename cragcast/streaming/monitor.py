"""Streaming fetch monitor: responses per status and fetch day, as they arrive.

Responses may arrive in any order and any time after they were stored, so there
is no watermark: the state keeps the id of every response counted, and one row
per (status, day).  The complete result is rewritten after each micro-batch,
and the checkpoint keeps both states, so a restart never counts a response
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragcast.functions.timecols import utc_day
from cragcast.schemas import FORECAST_RESPONSES
from cragcast.streaming.merges import read_stream, run_until_caught_up

LATE_AFTER_S = 86_400


def monitor_counts(stream: DataFrame) -> DataFrame:
    late = (F.unix_micros("stored_at") - F.unix_micros("fetched_at")) > F.lit(LATE_AFTER_S * 1_000_000)
    unique = stream.dropDuplicates(["response_id"])
    return (unique.groupBy("status", utc_day(F.col("fetched_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(late).alias("late"),
                 F.sum(F.col("attempts").cast("long")).alias("attempts")))


class FetchMonitor:
    def __init__(self, spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.max_files = max_files_per_trigger

    def _handle(self, counts: DataFrame, epoch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{self.root}/counts")

    def run(self) -> None:
        stream = read_stream(self.spark, self.source, FORECAST_RESPONSES, self.max_files)
        run_until_caught_up(monitor_counts(stream), self._handle, f"{self.root}/checkpoint",
                            output_mode="complete")

    def counts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/counts").select(
            "status", "day", "responses", "late", "attempts")
