"""Influencer search over active influencers and their active accounts."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.files import _as_date

SEARCH_LIMIT = 50


@dataclass(frozen=True)
class SearchFilter:
    """Optional search criteria; text is trimmed and blank means absent."""

    keyword: str | None = None
    platform: str | None = None
    category: str | None = None
    content_type: str | None = None
    min_followers: int | None = None
    max_followers: int | None = None

    @staticmethod
    def _clean(v: str | None) -> str | None:
        if v is None:
            return None
        v = v.strip()
        return v or None

    def cleaned(self) -> "SearchFilter":
        return SearchFilter(self._clean(self.keyword), self._clean(self.platform),
                            self._clean(self.category), self._clean(self.content_type),
                            self.min_followers, self.max_followers)


def influencer_search(influencer: DataFrame, platform_account: DataFrame,
                      category_type: DataFrame, content: DataFrame, history: DataFrame,
                      today, criteria: SearchFilter = SearchFilter(),
                      limit: int = SEARCH_LIMIT) -> DataFrame:
    """First ``limit`` active (influencer, account) rows matching ``criteria``.

    Followers are the account's insight of the day before ``today`` (0 when
    missing).  Order: influencer nickname descending, followers descending
    (missing last), influencer id descending, account id ascending.  The
    limit is a global top-k, planned as a per-partition top-k plus one
    merge, never a full sort.
    """
    f = criteria.cleaned()
    yesterday = _as_date(today) - _dt.timedelta(days=1)
    infl = influencer.filter(F.col("is_deleted") == F.lit(False)).select("influencer_id", "nickname")
    acc = platform_account.filter(F.col("is_deleted") == F.lit(False)).select(
        "influencer_id", "platform_account_id", "platform_type_id", "account_nickname",
        "account_url", "category_type_id")
    rows = infl.join(acc, "influencer_id")
    ins = history.filter(F.col("snapshot_date") == F.lit(yesterday)).select(
        "platform_account_id", F.col("total_followers").alias("_f"), F.lit(True).alias("_has"))
    rows = rows.join(ins, "platform_account_id", "left")
    cats = F.broadcast(category_type.select(F.col("category_type_id"),
                                            F.col("category_type_name").alias("_cat")))
    rows = rows.join(cats, "category_type_id", "left").withColumn(
        "category_name", F.coalesce(F.col("_cat"), F.lit("")))
    if f.keyword is not None:
        kw = F.lower(F.lit(f.keyword))
        rows = rows.filter(F.lower("nickname").contains(kw)
                           | F.lower("account_nickname").contains(kw))
    if f.platform is not None:
        rows = rows.filter(F.upper("platform_type_id") == F.upper(F.lit(f.platform)))
    if f.category is not None:
        rows = rows.filter(F.col("category_name") == F.lit(f.category))
    if f.content_type is not None:
        has_type = (content.filter(F.col("content_type_id") == F.lit(f.content_type))
                    .select("platform_account_id").distinct())
        rows = rows.join(has_type, "platform_account_id", "left_semi")
    if f.min_followers is not None:
        rows = rows.filter(F.col("_has") & (F.col("_f") >= F.lit(f.min_followers)))
    if f.max_followers is not None:
        rows = rows.filter(F.col("_has") & (F.col("_f") <= F.lit(f.max_followers)))
    order = [F.col("nickname").desc(), F.col("_f").desc_nulls_last(),
             F.col("influencer_id").desc(), F.col("platform_account_id").asc()]
    top = rows.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("result_rank"), "influencer_id", "nickname",
        "platform_account_id", "platform_type_id", "account_nickname", "account_url",
        F.coalesce(F.col("_f"), F.lit(0)).cast("bigint").alias("followers"), "category_name")


def influencer_search_nested(results: DataFrame) -> DataFrame:
    """Search rows grouped per influencer, accounts nested in result order."""
    acct = F.struct("result_rank", "platform_account_id", "platform_type_id", "account_nickname",
                    "account_url", "followers", "category_name")
    grouped = results.groupBy("influencer_id", "nickname").agg(
        F.min("result_rank").alias("first_rank"), F.sort_array(F.collect_list(acct)).alias("_a"))
    return grouped.select(
        "first_rank", "influencer_id", "nickname",
        F.transform("_a", lambda s: F.struct(
            s["platform_account_id"].alias("platform_account_id"),
            s["platform_type_id"].alias("platform_type_id"),
            s["account_nickname"].alias("account_nickname"),
            s["account_url"].alias("account_url"), s["followers"].alias("followers"),
            s["category_name"].alias("category_name"))).alias("accounts")).orderBy("first_rank")


INFLUENCER_SEARCH_SQL = """
WITH h AS (SELECT platform_account_id, total_followers FROM ($history_raw)
           WHERE snapshot_date = $today - INTERVAL 1 DAY),
r AS (
  SELECT i.influencer_id, i.nickname, p.platform_account_id, p.platform_type_id, p.account_nickname,
         p.account_url, h.total_followers AS f, h.platform_account_id IS NOT NULL AS has,
         COALESCE(t.category_type_name, '') AS category_name
  FROM influencer i JOIN platform_account p ON p.influencer_id = i.influencer_id
  LEFT JOIN h ON h.platform_account_id = p.platform_account_id
  LEFT JOIN category_type t ON t.category_type_id = p.category_type_id
  WHERE i.is_deleted = FALSE AND p.is_deleted = FALSE AND $where_raw
)
SELECT CAST(row_number() OVER (ORDER BY nickname DESC, f DESC NULLS LAST, influencer_id DESC,
                                platform_account_id) AS INTEGER) AS result_rank,
       influencer_id, nickname, platform_account_id, platform_type_id, account_nickname, account_url,
       COALESCE(f, 0)::BIGINT AS followers, category_name
FROM r ORDER BY result_rank LIMIT $limit_raw
"""

INFLUENCER_SEARCH_NESTED_SQL = """
SELECT CAST(MIN(result_rank) AS INTEGER) AS first_rank, influencer_id, nickname,
       list({'platform_account_id': platform_account_id, 'platform_type_id': platform_type_id,
             'account_nickname': account_nickname, 'account_url': account_url,
             'followers': followers, 'category_name': category_name} ORDER BY result_rank) AS accounts
FROM ($search_raw) GROUP BY influencer_id, nickname
"""
