"""Related-category trends.

Two categories are related when their contents use the same tags.  For a
chosen category C, every other category K scores by the share of C's
distinct tags of the period that K's contents also used; the most related
categories are reported with their view and content trend: totals of the
period against the same number of days before it.

Contents take the category of their account's counted account file of the
same day.  Tag sets are joined by equality on the tag (one row per
(category, tag) pair), so no pairs of contents or categories are formed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.files import _as_date, content_files, latest_account_files

PERIOD_DAYS = 7


def related_category_trends(raw_content: DataFrame, raw_account: DataFrame, platform: str,
                            category: str, day, period_days: int = PERIOD_DAYS) -> DataFrame:
    """All categories related to ``category``, the closest first, with their trends."""
    end = _as_date(day)
    start = end - _dt.timedelta(days=period_days - 1)
    before = start - _dt.timedelta(days=period_days)
    days = [before + _dt.timedelta(days=i) for i in range(2 * period_days)]
    files = content_files(raw_content, platform, days, ["account_nickname", "views_count", "tags"])
    cats = (latest_account_files(raw_account, platform, days, ("category_name",),
                                 with_null_nicknames=False)
            .filter(F.col("category_name").isNotNull())
            .select("platform", "dt", "account_nickname", "category_name"))
    rows = (files.join(cats, ["platform", "dt", "account_nickname"])
            .withColumn("current", F.col("dt") >= F.lit(start)))
    tags = (rows.filter("current").select("category_name", F.explode("tags").alias("tag"))
            .filter(F.col("tag").isNotNull() & (F.length("tag") >= 2)).distinct())
    own = tags.filter(F.col("category_name") == F.lit(category)).select("tag")
    # Shared tags per category, the chosen one included (its count is its tag total).
    shared = tags.join(own, "tag").groupBy("category_name").agg(
        F.count(F.lit(1)).alias("shared_tags"))
    trend = rows.groupBy("category_name").agg(
        F.sum(F.when(F.col("current"), F.coalesce("views_count", F.lit(0))).otherwise(0))
        .alias("current_views"),
        F.sum(F.when(~F.col("current"), F.coalesce("views_count", F.lit(0))).otherwise(0))
        .alias("previous_views"),
        F.count(F.when(F.col("current"), 1)).alias("current_contents"),
        F.count(F.when(~F.col("current"), 1)).alias("previous_contents"))
    # One row per category (a fixed, small list), so a window over all of them is cheap.
    own_tags = F.max(F.when(F.col("category_name") == F.lit(category), F.col("shared_tags"))
                     ).over(Window.partitionBy())
    scored = (shared.join(trend, "category_name").withColumn("_own", own_tags)
              .filter(F.col("category_name") != F.lit(category))
              .withColumn("relatedness", F.round(F.col("shared_tags") / F.col("_own"), 4)))
    order = [F.col("relatedness").desc(), F.col("shared_tags").desc(), F.col("category_name").asc()]
    growth = F.when(F.col("previous_views") == 0, F.lit(None)).otherwise(
        F.round((F.col("current_views") - F.col("previous_views")) / F.col("previous_views"), 4))
    return scored.select(
        F.lit(platform).alias("platform"), F.lit(end).alias("snapshot_date"),
        F.lit(category).alias("category_name"),
        F.row_number().over(Window.orderBy(*order)).alias("related_rank"),
        F.col("category_name").alias("related_category"), "shared_tags", "relatedness",
        F.col("current_views").cast("bigint").alias("current_views"),
        F.col("previous_views").cast("bigint").alias("previous_views"),
        growth.alias("view_growth"), "current_contents", "previous_contents")
