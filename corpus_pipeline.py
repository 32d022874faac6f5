"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before left and returns them with
the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragcast.llm import decontamination, language_id, line_dedup, packing, simhash
from cragcast.llm.common import read_table, save


def _wrapped(documents: DataFrame) -> DataFrame:
    """Whole rows as ``document`` beside a key, so that no column can clash; equal rows share a key."""
    return documents.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct("*").alias("document"))


def keep_identified(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, null and empty texts among them; repeated rows stay."""
    dictionaries = language_id.fit_dictionaries(documents)
    return language_id.identify(_wrapped(documents), dictionaries).where("accepted").select("document.*")


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one; ``n_chars`` follows the text.

    A document of nothing but repeated lines goes altogether.  Null and empty texts
    stay, and rows that are equal count as one document, not as copies.
    """
    whole = documents.select("doc_id", "text", F.struct("*").alias("document"))
    cleaned = line_dedup.without_repeated_lines(whole).where("n_removed = 0 or text rlike '\\\\S'").withColumn(
        "document", F.col("document").withField("text", F.col("text")))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("document", F.col("document").withField("n_chars", F.length("text").cast("long")))
    return cleaned.select("document.*")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    wrapped = _wrapped(documents)
    groups = simhash.simhash_components(wrapped).select(F.col("doc_id").alias("key"), "component_id")
    ids = wrapped.select(F.col("doc_id").alias("key"), F.col("document.doc_id").alias("id")).distinct()
    kept = groups.distinct().join(ids, "key").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"].alias("doc_id"))
    return (wrapped.join(save(kept.select("doc_id")), "doc_id").groupBy("doc_id")
            .agg(F.first("document").alias("document")).select("document.*"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with their repeated rows; null and empty texts hold none."""
    wrapped = _wrapped(documents)
    leaks = decontamination.benchmark_leaks(wrapped, read_table(spark, source_dir, "benchmark"))
    return wrapped.join(save(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select("document.*")


def pack(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, repeated rows again; a null text is one end mark."""
    return packing.pack_documents(documents, packing.default_tokenizer())


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each on what the one before has written."""
    result = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        result = stage(spark, result, source_dir)
        if number < len(STAGES):
            result = save(result)
    return result
