"""URL filtering by given rules and by rules mined from the URLs that those judge."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.tables import stored

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to the path, A-Z lower-cased, and the path; both empty for other texts."""
    url = F.coalesce(url, F.lit(""))
    parts = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule for a host or a domain above it whose path begins the URL's, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Distinct parts of a host, and of a path without its numbers, marked by where they stand."""
    hosts = F.transform(F.split(host, r"\."), lambda part: F.concat(F.lit("host "), part))
    words = F.filter(F.split(path, r"[^\p{L}]+"), lambda part: part != "")
    return F.array_sort(F.array_distinct(F.concat(hosts, F.transform(words, lambda part: F.concat(F.lit("path "), F.lower(part))))))


def mine_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.9, longest: int = 3) -> DataFrame:
    """Token combinations that predict a verdict: (tokens, verdict, confidence, support).

    labelled: (tokens, verdict). A combination is kept if `support` of the labelled URLs have
    it and the verdict, `confidence` of those with it have the verdict, and it has `longest`
    tokens at most. At most 1 / support tokens a URL place are frequent, whatever the table's size.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    to = F.col("consequent")[0]
    mined = mined.where(to.startswith("verdict ") & (F.size("antecedent") <= longest) & ~F.exists("antecedent", lambda t: t.startswith("verdict ")))
    return mined.select(F.col("antecedent").alias("tokens"), F.substring_index(to, " ", -1).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = ALLOW, support: float = 0.01, confidence: float = 0.9) -> DataFrame:
    """Add host, path, rule and verdict to pages, replacing columns of these names.

    The given rules judge the URLs they fit. Those verdicts are the labels from which
    combinations of URL tokens are mined; for any other URL, the most confident combination
    that it holds decides (then the most frequent, then the longest), and without any, `otherwise`.
    Null URLs and texts without `://` have empty hosts and paths and no tokens.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = pages.where("rule is not null").select(tokens(F.col("host"), F.col("path")).alias("tokens"), "rule.verdict")
    mined = stored(mine_rules(labelled, support, confidence)) if labelled.take(1) else None
    if mined is None:
        return pages.withColumn("verdict", F.lit(otherwise)).withColumn("rule", F.col("rule.rule"))
    # Equal token sets are judged once. A combination is looked up by its first token.
    open_pages = pages.withColumn("tokens", F.when(F.col("rule").isNull(), tokens(F.col("host"), F.col("path"))))
    sets = open_pages.where("tokens is not null").select("tokens").distinct()
    index = mined.select(F.array_sort("tokens").alias("needed"), F.col("verdict").alias("mined"), "confidence", "support")
    index = index.withColumn("token", F.col("needed")[0])
    met = sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    best = met.groupBy("tokens").agg(F.max_by("mined", F.struct("confidence", "support", F.size("needed"), "mined")).alias("mined"))
    judged = open_pages.join(best, "tokens", "left").withColumn("verdict", F.coalesce("rule.verdict", "mined", F.lit(otherwise)))
    return judged.withColumn("rule", F.col("rule.rule")).drop("tokens", "mined")
