"""URL verdicts from host and path rules, and from mined token rules where none fits.

Everything runs as DataFrame expressions; frequent token sets come from Spark's
FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKED = "verdict=block"


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumn("host", F.translate(host, UPPER, LOWER)).withColumn("path", path)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct lower-case words of a url; numbers differ on every page and are left out."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda word: word.rlike(r"\p{L}")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6,
               min_urls: int = 5) -> DataFrame:
    """Token combinations that predict a blocked url.

    ``labelled`` has ``tokens`` and the boolean ``blocked``.  Keeps combinations
    that occur, together with the label, in at least ``min_support`` of the urls
    and in at least ``min_urls`` of them, as fewer may agree by chance,
    and of which at least ``min_confidence`` are blocked; a combination that holds
    all tokens of a shorter one adds nothing and is dropped.  ``anchor`` is the
    token under which the inverted index files the rule: its rarest.
    """
    baskets = labelled.where("tokens is not null and blocked is not null").select(
        F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    urls = baskets.count()
    least = min(max(min_support, (min_urls - 0.5) / max(urls, 1)), 1.0)
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where((F.col("consequent")[0] == BLOCKED) & (F.lit(urls) >= min_urls)).select(
        F.col("antecedent").alias("rule_tokens"), "confidence", "support")
    singles = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    filed = (rules.withColumn("token", F.explode("rule_tokens")).join(singles, "token")
             .groupBy("rule_tokens", "confidence", "support")
             .agg(F.min_by("token", F.struct("freq", "token")).alias("anchor")))
    general = filed.select(F.col("anchor").alias("token"), F.col("rule_tokens").alias("fewer"))
    implied = (filed.withColumn("token", F.explode("rule_tokens")).join(general, "token")
               .where((F.size("fewer") < F.size("rule_tokens")) & (F.size(F.array_except("fewer", "rule_tokens")) == 0))
               .select("rule_tokens").distinct())
    return filed.join(implied, "rule_tokens", "left_anti")


def judge_urls(pages: DataFrame, rules: DataFrame, mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``page_id`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the url's path starts with the rule's path; the longest
    fitting rule wins.  Without one, ``rule`` is null and the url is blocked if
    it holds all tokens of a mined rule.  Each distinct url is judged once.
    """
    parts = with_url_parts(pages.select("page_id", "url")).drop("url")
    distinct = parts.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    given = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         F.col("verdict").alias("rule_verdict"), F.concat("host", "path").alias("rule"))
    fitting = (distinct.withColumn("rule_host", F.explode(suffixes)).join(given, "rule_host")
               .where(F.expr("startswith(path, rule_path)")).groupBy("host", "path")
               .agg(F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), F.col("rule"))).alias("best")))
    tokens = url_tokens(F.col("host"), F.col("path"))
    caught = (distinct.withColumn("tokens", tokens).withColumn("anchor", F.explode("tokens")).join(mined, "anchor")
              .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
              .select("host", "path", F.lit("block").alias("caught")).distinct())
    judged = distinct.join(fitting, ["host", "path"], "left").join(caught, ["host", "path"], "left").select(
        "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", "caught", F.lit("allow")).alias("verdict"))
    return parts.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")
