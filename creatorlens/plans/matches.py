"""Influencers that an advertiser may want to talk to: those most like the ones it talks to already.

Influencers with accounts of the same kinds (platform and category) are alike to every
advertiser, so advertisers are compared with these profiles, not with influencers.  There
are few profiles however many influencers there are, and of each only the first candidates
are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.topk import top_k
from creatorlens.plans.dashboards import latest_account_insight, stored_rows

MATCHES = 10


def profiles(platform_account: DataFrame) -> DataFrame:
    """``influencer_id, profile``: the kinds of the influencer's live accounts, in order; accounts without a category have none."""
    kind = F.concat_ws(":", "platform_type_id", F.col("category_type_id").cast("string"))
    return (platform_account.filter(~F.col("is_deleted") & F.col("category_type_id").isNotNull())
            .groupBy("influencer_id").agg(F.array_join(F.sort_array(F.collect_set(kind)), " ").alias("profile")))


def followers(history: DataFrame, platform_account: DataFrame) -> DataFrame:
    """``influencer_id, followers``: summed over the latest insight rows of the live accounts."""
    live = platform_account.filter(~F.col("is_deleted")).select("platform_account_id", "influencer_id")
    return (latest_account_insight(history).join(live, "platform_account_id").groupBy("influencer_id")
            .agg(F.sum("total_followers").alias("followers")))


def profile_counts(met: DataFrame, sizes: DataFrame) -> DataFrame:
    """``match_count`` of each advertiser and profile that share a kind, with the profile's ``size`` and the ``contacts`` who have it.

    ``met`` counts an advertiser's contacts by profile, ``sizes`` the candidates of each profile.
    Both are small beside the result, so the number of tasks is set: Spark would choose it by
    their size and put all pairs into one task.
    """
    tasks = int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = met.withColumnRenamed("profile", "met_profile")
    alike = met.select("met_profile").distinct().repartition(tasks, F.struct("met_profile")).join(
        F.broadcast(sizes), F.arrays_overlap(F.split("met_profile", " "), F.split("profile", " ")))
    # Contacts are no candidates: so many more of a profile may have to be looked at.
    same = F.when(F.col("met_profile") == F.col("profile"), F.col("contacts")).otherwise(0)
    return (met.join(alike, "met_profile").repartition(tasks, "advertiser_id").groupBy("advertiser_id", "profile")
            .agg(F.sum("contacts").alias("match_count"), F.max("size").alias("size"), F.sum(same).alias("contacts")))


def advertiser_matches(chat_room: DataFrame, influencer: DataFrame, platform_account: DataFrame, history: DataFrame,
                       n: int = MATCHES) -> DataFrame:
    """Each advertiser's first ``n`` live influencers that it has no room with.

    They are ordered by ``match_count``, the contacts of the advertiser that have an account
    of a kind that the influencer has too, then by followers, then by id.  Influencers without
    a match are left out.
    """
    known = stored_rows(profiles(platform_account))
    contacts = stored_rows(chat_room.select("advertiser_id", "influencer_id").distinct())
    live = influencer.filter(~F.col("is_deleted")).select("influencer_id")
    candidates = stored_rows(known.join(live, "influencer_id").join(followers(history, platform_account), "influencer_id", "left")
                             .withColumn("followers", F.coalesce("followers", F.lit(0)).cast("bigint")))

    met = contacts.join(known, "influencer_id").groupBy("advertiser_id", "profile").agg(F.count("*").alias("contacts"))
    sizes = candidates.groupBy("profile").agg(F.count("*").alias("size"))
    counts = profile_counts(met, sizes)
    better = Window.partitionBy("advertiser_id").orderBy(F.desc("match_count")).rangeBetween(Window.unboundedPreceding, -1)
    needed = (counts.withColumn("ahead", F.coalesce(F.sum(F.col("size") - F.col("contacts")).over(better), F.lit(0)))
              .filter(F.col("ahead") < n))
    most = met.agg(F.max("contacts")).first()[0] or 0
    first = top_k(candidates, ["profile"], [F.desc("followers"), F.asc("influencer_id")], n + most, "place")
    found = (needed.join(first, "profile").filter(F.col("place") <= n + F.col("contacts"))
             .join(contacts, ["advertiser_id", "influencer_id"], "left_anti"))
    best = top_k(found, ["advertiser_id"], [F.desc("match_count"), F.desc("followers"), F.asc("influencer_id")], n, "match_rank")
    return best.select("advertiser_id", "match_rank", "influencer_id", "match_count", "followers")


ADVERTISER_MATCHES_SQL = """
WITH a AS (SELECT * FROM platform_account WHERE NOT is_deleted),
k AS (SELECT DISTINCT influencer_id, platform_type_id, category_type_id FROM a WHERE category_type_id IS NOT NULL),
c AS (SELECT DISTINCT advertiser_id, influencer_id FROM chat_room),
f AS (SELECT a.influencer_id, SUM(l.total_followers) AS followers
      FROM (SELECT *, row_number() OVER (PARTITION BY platform_account_id ORDER BY snapshot_date DESC) AS rn FROM ($history_raw)) l
      JOIN a USING (platform_account_id) WHERE l.rn = 1 GROUP BY a.influencer_id),
m AS (SELECT c.advertiser_id, y.influencer_id, COUNT(DISTINCT c.influencer_id) AS match_count
      FROM c JOIN k x ON x.influencer_id = c.influencer_id
      JOIN k y ON y.platform_type_id = x.platform_type_id AND y.category_type_id = x.category_type_id
      JOIN influencer i ON i.influencer_id = y.influencer_id AND NOT i.is_deleted
      WHERE NOT EXISTS (SELECT 1 FROM c d WHERE d.advertiser_id = c.advertiser_id AND d.influencer_id = y.influencer_id)
      GROUP BY ALL)
SELECT advertiser_id, CAST(match_rank AS INTEGER) AS match_rank, influencer_id, match_count, followers FROM (
  SELECT m.*, COALESCE(f.followers, 0)::BIGINT AS followers, row_number() OVER (PARTITION BY advertiser_id
         ORDER BY match_count DESC, COALESCE(f.followers, 0) DESC, m.influencer_id) AS match_rank
  FROM m LEFT JOIN f USING (influencer_id)) WHERE match_rank <= 10
"""
