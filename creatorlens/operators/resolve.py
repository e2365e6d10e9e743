"""Resolving crawled names and external ids to stored ids.

Each lookup is a small aggregate of a stored table joined back by equality;
Spark broadcasts it when its measured size is under the broadcast threshold
and shuffles otherwise, so no lookup assumes the dimension stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def platform_type(platform: Column | str) -> Column:
    """Stored platform code of a drop folder name (``youtube`` -> ``YOUTUBE``)."""
    col = F.col(platform) if isinstance(platform, str) else platform
    return F.upper(col)


def resolved_accounts(platform_account: DataFrame) -> DataFrame:
    """(platform_type_id, account_nickname) pairs held by exactly one account row.

    Deleted rows count too: a nickname shared by two rows is ambiguous and
    resolves to nothing.
    """
    return (
        platform_account
        .groupBy("platform_type_id", "account_nickname")
        .agg(F.count(F.lit(1)).alias("_rows"),
             F.min("platform_account_id").alias("platform_account_id"),
             F.min("influencer_id").alias("influencer_id"))
        .filter(F.col("_rows") == 1)
        .drop("_rows")
    )


def content_ids(content: DataFrame) -> DataFrame:
    """Smallest stored content_id per (platform_type_id, external_content_id)."""
    return (content.groupBy("platform_type_id", "external_content_id")
            .agg(F.min("content_id").alias("content_id")))


def category_ids(category_type: DataFrame) -> DataFrame:
    """category_type_id per category name.

    The category lookup is a fixed list of a dozen names that does not grow
    with the data, so it is always broadcast.
    """
    return F.broadcast(
        category_type.groupBy(F.col("category_type_name").alias("category_name"))
        .agg(F.min("category_type_id").alias("category_type_id"))
    )


def with_account_ids(df: DataFrame, platform_account: DataFrame, how: str = "left",
                     keep_influencer: bool = False) -> DataFrame:
    """Attach platform_account_id (and influencer_id) by (platform, nickname)."""
    acc = resolved_accounts(platform_account)
    cols = ["platform_account_id"] + (["influencer_id"] if keep_influencer else [])
    acc = acc.select(F.col("platform_type_id").alias("_ptype"),
                     F.col("account_nickname").alias("_nick"), *cols)
    cond = ((platform_type(F.col("platform")) == F.col("_ptype"))
            & (F.col("account_nickname") == F.col("_nick")))
    return df.join(acc, cond, how).drop("_ptype", "_nick")


def with_content_ids(df: DataFrame, content: DataFrame) -> DataFrame:
    """Attach content_id by (platform, external_content_id); null when unknown."""
    ids = content_ids(content).select(F.col("platform_type_id").alias("_ptype"),
                                      F.col("external_content_id").alias("_ext"),
                                      "content_id")
    cond = ((platform_type(F.col("platform")) == F.col("_ptype"))
            & (F.col("external_content_id") == F.col("_ext")))
    return df.join(ids, cond, "left").drop("_ptype", "_ext")


def with_category_ids(df: DataFrame, category_type: DataFrame) -> DataFrame:
    """Attach category_type_id by category name; null when unknown."""
    return df.join(category_ids(category_type), "category_name", "left")


def one_account_filter(platform_account: DataFrame, platform_account_id: int) -> Column:
    """A literal predicate on account_nickname selecting one stored account's rows.

    The account's nickname is looked up once (a single-row read), so the
    predicate is a literal the parquet scans can push down, and rows of
    other accounts are never read into the job.
    """
    rows = (platform_account.filter(F.col("platform_account_id") == F.lit(platform_account_id))
            .select("account_nickname").limit(2).collect())
    nicks = sorted({r["account_nickname"] for r in rows if r["account_nickname"] is not None})
    return F.col("account_nickname").isin(nicks) if nicks else F.lit(False)
