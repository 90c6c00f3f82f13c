"""URL filters: listed rules first, then token combinations that labels show to be bad.

A listed rule names a host and a path prefix and fits all subdomains; the
longest fitting rule decides. For other URLs, Spark's FP-growth mines
combinations of URL tokens from labelled pages. A combination that is frequent
enough and mostly labelled bad becomes a rule, unless chance explains it: as
thousands of combinations are tried, the share of bad pages must lie far above
the overall one for the number of pages seen. Rules are matched through an
index on their rarest token, over distinct token sets, so that a token on a
third of all pages costs no more than one row per token set.

URLs that are null or have no "://" have an empty host and path and no tokens;
only a listed rule or a mined one can block, so they are allowed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BAD = "label:bad"
#: Least share of the labelled pages that have a combination, and of those the share labelled bad.
LEAST_SUPPORT = 0.002
LEAST_CONFIDENCE = 0.6
#: Standard errors between a combination's share of bad pages and the overall share.
CERTAINTY = 5.0
#: Pages with the same tokens are dealt over this many keys.
SPREAD = 16


@dataclass(frozen=True)
class ListedRule:
    """`place` is a host, a slash and a path prefix, such as example.org/news/."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        own, _, prefix = self.place.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{prefix}")


def host_of(url: Column) -> Column:
    """Lower-cased for A to Z only."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path parts, marked by where they stand; numbers are one token."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(F.lower(path), r"[/._-]+"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.sort_array(F.array_distinct(F.array_remove(F.array_remove(F.concat(labels, parts), "host:"), "path:")))


def least_likely_share(share: Column, pages: Column, errors: float = CERTAINTY) -> Column:
    """The lower end of the Wilson score interval of a share seen on some pages."""
    square = errors * errors
    spread = F.sqrt(share * (1 - share) / pages + square / (4 * pages * pages))
    return (share + square / (2 * pages) - errors * spread) / (1 + square / pages)


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations (`tokens`, `confidence`, `key`) that mark bad pages.

    `labelled` has `tokens` and a boolean `bad`. `key` is the combination's
    rarest token. A rule is dropped when one with fewer tokens is as sure, or
    when its share of bad pages may be the overall one.
    """
    items = labelled.select(F.when(F.col("bad"), F.array_append("tokens", BAD)).otherwise(F.col("tokens")).alias("items"))
    items = items.where(F.size("items") > 0)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    pages = F.col("support") * F.lit(items.count()) / F.col("confidence")  # those that have the combination
    overall = F.col("confidence") / F.col("lift")
    sure = model.associationRules.where(F.array_contains("consequent", BAD) & (least_likely_share(F.col("confidence"), pages) > overall))
    mined = sure.select(F.sort_array("antecedent").alias("tokens"), "confidence")
    part = F.explode(F.when(F.size("tokens") > 1, F.transform("tokens", lambda t: F.array_remove("tokens", t))))
    shorter = mined.select("tokens", F.col("confidence").alias("_own"), part.alias("_part"))
    known = mined.select(F.col("tokens").alias("_part"), F.col("confidence").alias("_sure"))
    spare = shorter.join(known, "_part").where("_sure >= _own").select("tokens")
    kept = mined.join(spare, "tokens", "left_anti")
    singles = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    keyed = kept.select("*", F.explode("tokens").alias("key")).join(singles, "key")
    return keyed.groupBy("tokens", "confidence").agg(F.min_by("key", F.struct("freq", "key")).alias("key"))


def judge_urls(pages: DataFrame, labels: DataFrame, listed: tuple[ListedRule, ...]) -> DataFrame:
    """Adds host, path, rule (the listed one that decided, or null), confidence (of a mined one) and verdict.

    `labels` has the pages' page_id and a boolean `bad`; pages without a label are judged too.
    """
    columns = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict", "confidence")]
    split = pages.select(*columns, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    tokens = split.withColumn("_tokens", url_tokens(F.col("host"), F.col("path")))

    known = labels.where("bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    labelled = tokens.select("page_id", F.col("_tokens").alias("tokens")).join(known, "page_id")
    rules = mine_rules(labelled).select(F.col("tokens").alias("_rule"), "confidence", "key")
    sets = tokens.select("_tokens").distinct()
    hits = sets.select("_tokens", F.explode("_tokens").alias("key")).join(rules, "key")
    hits = hits.where(F.size(F.array_except("_rule", "_tokens")) == 0)
    blocked = hits.groupBy("_tokens").agg(F.max("confidence").alias("confidence"))
    blocked = blocked.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))

    # the longest place first, so that the first rule that fits decides
    ordered = sorted(listed, key=lambda r: -len(r.place))
    fitting = F.coalesce(
        *(
            F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.place).alias("place"), F.lit(r.verdict).alias("verdict")))
            for r in ordered
        ),
        F.lit(None).cast("struct<place string, verdict string>"),
    )
    parted = tokens.withColumn("_part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))
    judged = parted.join(blocked, ["_tokens", "_part"], "left").withColumn("_listed", fitting)
    verdict = F.coalesce("_listed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return judged.select(*columns, "host", "path", F.col("_listed.place").alias("rule"), "confidence", verdict.alias("verdict"))
