"""Decide by address which pages to leave out.

A short list of rules decides what it covers.  For all other addresses a
gradient-boosted forest decides, which has learned from labelled addresses: how
long and deep an address is, what characters it has, how many parameters, and how
often addresses with the same ending of the host or the same first folder were
blocked.  Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.staging import staged

ALLOW, BLOCK = "allow", "block"
# Labelled addresses that are learned from at most, in expectation.
SAMPLE = 100_000
# An ending or folder counts from this many labelled addresses on, which bounds their number
# by SAMPLE / SEEN; its share of blocked ones starts from the overall share with weight PRIOR.
SEEN, PRIOR = 20, 10.0
# What an address can share with labelled ones: the last one, two and three names of the host,
# and the first folder of the path.
GROUPS = ["top_name", "two_names", "three_names", "folder"]
LEXICAL = ["url_chars", "host_chars", "path_chars", "host_names", "depth", "parameters", "digit_share", "mark_share", "entropy"]


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path: the host after the first ``://`` with A-Z in lower case, the path up to ``?`` or ``#``.

    Both are empty for a null address and one without ``://``.
    """
    def group(n: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return F.translate(group(1), string.ascii_uppercase, string.ascii_lowercase), group(2)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that covers an address, or null.

    A rule is a host and the start of a path, such as ``example.net/en/``, and covers
    the host's subdomains too.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        covers = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def described(rows: DataFrame, url: str = "url", host: str = "host", path: str = "path") -> DataFrame:
    """``rows`` with the numbers of LEXICAL and the texts of GROUPS."""
    address = F.coalesce(F.col(url), F.lit(""))
    length = F.greatest(F.length(address), F.lit(1))
    query = F.regexp_extract(address, r"(?s)\?([^#]*)", 1)
    # Entropy of the characters: each one's count is what the text loses without it.
    counts = F.transform(F.array_distinct(F.split(F.lower(address), "")),
                         lambda c: (F.length(address) - F.length(F.replace(F.lower(address), c, F.lit("")))) / length)
    names = F.split(host, r"\.")
    numbers = {
        "url_chars": F.length(address), "host_chars": F.length(host), "path_chars": F.length(path), "host_names": F.size(names),
        "depth": F.length(path) - F.length(F.replace(F.col(path), F.lit("/"), F.lit(""))),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "[&;]"))),
        "digit_share": F.length(F.regexp_replace(address, "[^0-9]", "")) / length,
        "mark_share": F.length(F.regexp_replace(address, "[A-Za-z0-9./:]", "")) / length,
        "entropy": F.aggregate(counts, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
    }
    groups = {name: F.substring_index(F.col(host), ".", -n) for n, name in enumerate(GROUPS[:3], 1)}
    groups["folder"] = F.regexp_extract(path, r"\A/([^/]*)/", 1)
    return rows.withColumns({**{name: value.cast("double") for name, value in numbers.items()}, **groups})


def blocked_shares(labelled: DataFrame, group: str) -> DataFrame:
    """``group`` and the share of blocked addresses among those that have it in common, where there are SEEN or more."""
    overall = labelled.agg(F.avg("blocked")).first()[0] or 0.0
    share = (F.sum("blocked") + PRIOR * overall) / (F.count("*") + PRIOR)
    return (labelled.groupBy(group).agg(share.alias(f"{group}_blocked"), F.count("*").alias("seen"))
            .where(F.col("seen") >= SEEN).drop("seen"))


def with_shares(rows: DataFrame, shares: list[DataFrame]) -> DataFrame:
    """``rows`` with the share of each group; -1 where too few labelled addresses have it."""
    for group, table in zip(GROUPS, shares):
        rows = rows.join(F.broadcast(table), group, "left").fillna(-1.0, [f"{group}_blocked"])
    return rows


def train(labelled: DataFrame, sample: int = SAMPLE, seed: int = 7) -> tuple[PipelineModel | None, list[DataFrame]]:
    """A forest and the shares it needs, from ``url, blocked`` (1 or 0); null labels are left out.

    Each address counts once, as blocked if any of its labels says so.  Of more than
    ``sample`` addresses an even part is taken, chosen by hash.  One half gives the
    shares and the other half the trees, so that no tree learns from a share that
    holds its own label.  There is no forest without both kinds of labels.
    """
    host, path = parts(F.col("url"))
    once = staged(labelled.where("blocked is not null and url is not null").groupBy("url").agg(F.max(F.col("blocked").cast("double")).alias("blocked")),
                  "labelled-urls")
    part = min(1.0, sample / max(1, once.count()))
    taken = once.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(part * (1 << 20)))
    rows = staged(described(taken.withColumns({"host": host, "path": path})).withColumn("half", F.crc32(F.col("url").cast("binary")) % 2), "url-sample")
    first, second = rows.where("half = 0"), rows.where("half = 1")
    shares = [staged(blocked_shares(first, group), "url-shares") for group in GROUPS]
    if second.select("blocked").distinct().count() < 2:
        return None, shares
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=[*LEXICAL, *[f"{group}_blocked" for group in GROUPS]], outputCol="features"),
        GBTClassifier(labelCol="blocked", maxIter=20, maxDepth=4, seed=seed),
    ])
    return forest.fit(with_shares(second, shares)), shares


def judge(pages: DataFrame, rules: Mapping[str, str], labelled: DataFrame | None = None, threshold: float = 0.5,
          key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict, probability`` for every page.

    ``rules`` maps each rule to ``allow`` or ``block``; the longest that covers an
    address decides, and ``rule`` is null where none does.  The forest gives all
    addresses their ``probability`` of being blocked and decides the rest.  It learns
    from ``labelled`` (``url, blocked``); left out, from the pages that the rules decide.

    Null addresses have an empty host and path and are judged like others.  Without
    both kinds of labels the probability is null and what no rule covers is allowed.
    Rows that repeat a key are judged one by one.
    """
    host, path = parts(F.col("url"))
    addresses = (pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumns({"host": host, "path": path})
                 .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    if labelled is None:
        labelled = addresses.where("rule is not null").select("url", (ruled == BLOCK).cast("int").alias("blocked"))
    forest, shares = train(labelled)
    if forest is None:
        scored = addresses.withColumn("chance", F.lit(None).cast("double"))
    else:
        scored = (forest.transform(with_shares(described(addresses), shares))
                  .withColumn("chance", vector_to_array("probability")[1]))
    own = F.when(F.col("chance") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce(ruled, own).alias("verdict"),
                         F.col("chance").alias("probability"))
