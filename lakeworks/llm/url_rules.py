"""URL filters: curated rules first, association rules mined from labelled URLs for the rest.

A URL is a set of tokens: the labels of its host, the segments of its path
and the names of its query parameters.  FP-growth finds the token
combinations that are frequent among labelled URLs; those that nearly always
come with one label become rules.  An inverted index from each rule's rarest
token finds the rules that a URL holds in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import materialize, read_table


class UrlRule(NamedTuple):
    """A verdict on a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


CURATED = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
           UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path; both empty for null and for text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: Sequence[UrlRule], give: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits; null where none does."""
    fits = lambda r: (((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path))
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*(F.when(fits(r), F.lit(getattr(r, give))) for r in longest), F.lit(None).cast("string"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL, marked by where they stand; numbers are left out."""
    marked = lambda parts, mark: F.transform(F.filter(parts, lambda t: ~t.rlike(r"^\d*$")), lambda t: F.concat(F.lit(mark), t))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    return F.array_distinct(F.concat(marked(F.split(host, r"\."), "host "), marked(F.split(path, "/"), "path "),
                                     marked(names, "query ")))


def telling_tokens(urls: DataFrame, share: float) -> DataFrame:
    """``id`` and ``items``: the tokens of each URL that at least ``share`` of all have, one of each group that always comes together.

    Tokens with the same rows tell the same, and together they would give
    FP-growth every subset of theirs to list.  ``share`` also bounds the number of
    tokens that are left, so they can be broadcast.
    """
    tokens = urls.select("id", F.explode("tokens").alias("token"))
    rows = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("a"),
                                       F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b")).filter(F.col("n") >= share * urls.count())
    kept = rows.groupBy("n", "a", "b").agg(F.min("token").alias("token")).select("token")
    return tokens.join(F.broadcast(kept), "token").groupBy("id").agg(F.collect_list("token").alias("items"))


def mine_rules(urls: DataFrame, least_rows: int = 20, least_share: float = 0.002,
               least_confidence: float = 0.75) -> DataFrame:
    """Token combinations that tell the label: ``tokens``, ``verdict``, ``confidence``, ``support``, ``anchor``.

    ``urls`` has ``tokens`` and ``verdict``, null where a URL has no label.  A
    rule needs ``least_rows`` rows and ``least_share`` of all.  Its label must
    hold for ``least_confidence`` of all URLs with its tokens, those without
    a label counted against it, so labels on one corner of a site say
    nothing about the rest.  ``anchor`` is the rule's rarest token.
    """
    mark = "verdict "
    known = F.when(F.col("verdict").isNull(), F.array().cast("array<string>")).otherwise(
        F.array(F.concat(F.lit(mark), "verdict")))
    numbered = materialize(urls.select(F.monotonically_increasing_id().alias("id"), "tokens", known.alias("known")))
    rows = numbered.count()
    schema = "tokens array<string>, verdict string, confidence double, support double, anchor string"
    if not rows:
        return urls.sparkSession.createDataFrame([], schema)
    support = min(1.0, max(least_share, least_rows / rows))
    telling = F.coalesce("items", F.array().cast("array<string>"))
    baskets = materialize(numbered.join(telling_tokens(numbered, support), "id", "left").select(F.concat(telling, "known").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=support,
                     minConfidence=least_confidence).fit(baskets)
    is_verdict = lambda item: item.startswith(mark)
    rules = model.associationRules.filter(
        is_verdict(F.element_at("consequent", 1)) & ~F.exists("antecedent", is_verdict))
    counts = (model.freqItemsets.filter(F.size("items") == 1)
              .select(F.element_at("items", 1).alias("token"), F.col("freq")))
    rarest = (rules.select("antecedent", F.explode("antecedent").alias("token")).join(counts, "token")
              .groupBy("antecedent").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor")))
    return rules.join(rarest, "antecedent").select(
        F.col("antecedent").alias("tokens"), F.substring(F.element_at("consequent", 1), len(mark) + 1, 1_000).alias("verdict"),
        "confidence", "support", "anchor")


def match_rules(urls: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Verdict of the surest rule that each URL holds in full: ``key``, ``verdict``; no row where none fits."""
    index = rules.select("anchor", F.col("tokens").alias("__needs"), F.struct(
        "confidence", "support", F.size("tokens").alias("n"), "verdict").alias("__rule"))
    found = (urls.select(key, "tokens", F.explode("tokens").alias("anchor")).join(index, "anchor")
             .filter(F.size(F.array_except("__needs", "tokens")) == 0))
    return found.groupBy(key).agg(F.max("__rule").alias("__rule")).select(key, F.col("__rule.verdict").alias("verdict"))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url",
               rules: Sequence[UrlRule] = CURATED) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The URLs that a curated rule judges are the labelled ones.  The others
    get the verdict of the mined rules, and ``allow`` where none fits.
    """
    host, path = url_parts(F.col("url"))
    parsed = (pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))
              .withColumns({"host": host, "path": path}))
    judged = parsed.withColumns({"rule": curated_rule(F.col("host"), F.col("path"), rules, "name"),
                                 "given": curated_rule(F.col("host"), F.col("path"), rules, "verdict")})
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")
    mined = mine_rules(judged.select(tokens, F.col("given").alias("verdict")))
    open_urls = judged.filter("given is null and url is not null").select("url", tokens).dropDuplicates(["url"])
    found = match_rules(open_urls, mined, "url").withColumnRenamed("verdict", "found")
    return judged.join(found, "url", "left").select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("given", "found", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, curated rule and verdict of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
