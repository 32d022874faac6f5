"""The corpus jobs over the stored tables; each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragcast.llm import (decontamination, embeddings, language_id, line_dedup, packing, passage_dedup, quality,
                          simhash, substring_dedup, url_filter)
from cragcast.llm.common import read_table


# Host, path and verdict of the url rules that hold whatever the mined rules say.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _held_out(folds: int, fold: int):
    """Documents of one fold are kept out of every fit."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out of the fit."""
    labels = read_table(spark, source_dir, "labels")
    scores = quality.quality_scores(read_table(spark, source_dir, "documents"),
                                    labels.where(~_held_out(5, 0)))
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the fit."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = language_id.fit_dictionaries(documents.where(~_held_out(4, 2)))
    return language_id.identify(documents.drop("lang"), dictionaries).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), packing.default_tokenizer())


def duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.vector_components(read_table(spark, source_dir, "embeddings"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block or allow every page by its url.

    The label of the document with the page's id says whether a url led to
    unwanted text: low quality or toxic.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    labels = read_table(spark, source_dir, "labels").select(
        F.col("doc_id").alias("page_id"), F.expr("quality = 0 or toxic = 1").alias("blocked"))
    labelled = url_filter.with_url_parts(pages).join(labels, "page_id").select(
        url_filter.url_tokens(F.col("host"), F.col("path")).alias("tokens"), "blocked")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, url_filter.mine_rules(labelled))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each item."""
    return decontamination.benchmark_leaks(read_table(spark, source_dir, "documents"),
                                           read_table(spark, source_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return line_dedup.without_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document occurs earlier in strings of 100 bytes, and a digest of the rest."""
    return substring_dedup.without_repeated_strings(read_table(spark, source_dir, "documents")).drop("kept")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 13 words that an earlier one has, and a digest of the rest."""
    return passage_dedup.without_repeated_passages(read_table(spark, source_dir, "documents")).drop("spans", "kept")
