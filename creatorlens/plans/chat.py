"""Chat reads: room lists with unread flags, message pages, message counts.

Room last-seen times are Seoul wall-clock times; message times are UTC
instants, converted to Seoul wall time before comparing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.topk import top_k

SEOUL = "Asia/Seoul"
PAGE_SIZE = 150
# Tasks that the messages of a room are dealt over.
SPREAD = 32
MESSAGE_COLUMNS = ["room_id", "page_pos", "message_id", "sender_id", "user_role", "content",
                   "message_type", "created_at", "has_more"]


def seoul_wall_time(instant: Column) -> Column:
    """A UTC instant as Asia/Seoul wall-clock time (timestamp without zone)."""
    return F.convert_timezone(None, F.lit(SEOUL), instant.cast("timestamp_ntz"))


def room_list(chat_room: DataFrame, chat_message: DataFrame, influencer: DataFrame) -> DataFrame:
    """Live rooms with messages for each side, with last message time and unread flag."""
    msgs = chat_message.select("room_id", "user_role", seoul_wall_time(F.col("created_at")).alias("t"))
    stats = msgs.groupBy("room_id").agg(
        F.max("t").alias("last_message_time"),
        F.max(F.when(F.col("user_role") != F.lit("INFLUENCER"), F.col("t"))).alias("_not_infl"),
        F.max(F.when(F.col("user_role") != F.lit("ADVERTISER"), F.col("t"))).alias("_not_adv"))
    rooms = chat_room.join(stats, chat_room["chat_room_id"] == stats["room_id"])
    known = influencer.select(F.col("influencer_id").alias("_iid")).distinct()
    rooms = rooms.join(known, F.col("influencer_id") == F.col("_iid"), "left").withColumn(
        "_known", F.col("_iid").isNotNull())

    def side(role: str, user: str, seen: str, deleted: str, other_max: str, extra=None):
        cond = F.col(deleted) == F.lit(False)
        if extra is not None:
            cond = cond & extra
        unread = F.col(seen).isNull() | F.coalesce(F.col(other_max) > F.col(seen), F.lit(False))
        return rooms.filter(cond).select("chat_room_id", F.lit(role).alias("role"),
                                         F.col(user).alias("user_id"), "last_message_time",
                                         unread.alias("has_unread"))

    return side("INFLUENCER", "influencer_id", "influencer_last_seen", "influencer_deleted",
                "_not_infl").unionByName(
        side("ADVERTISER", "advertiser_id", "advertiser_last_seen", "advertiser_deleted",
             "_not_adv", F.col("_known")))


def with_room(chat_message: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each message with its room's row of ``rooms`` (``room_id`` and more).

    A room can hold a large share of all messages, so where Spark shuffles them for the
    join, each room is dealt over SPREAD tasks, which its row is copied to.
    """
    copies = rooms.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    parted = chat_message.withColumn("_part", F.pmod(F.xxhash64("message_id"), F.lit(SPREAD)).cast("int"))
    return parted.join(copies, ["room_id", "_part"]).drop("_part")


def _page(rows: DataFrame, chat_room: DataFrame, order: list[Column], n: int, always_more=None) -> DataFrame:
    # The page is cut before anything needs a room in one place: a task ships n rows of it at most.
    page = top_k(rows, ["room_id"], order, n, "page_pos")
    page = page.join(chat_room.select(F.col("chat_room_id").alias("room_id")).distinct(), "room_id", "left_semi")
    size = F.max("page_pos").over(Window.partitionBy("room_id"))
    more = (size == F.lit(n)) if always_more is None else F.lit(always_more)
    return page.withColumn("has_more", more).select(*MESSAGE_COLUMNS)


def message_page_latest(chat_message: DataFrame, chat_room: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Newest ``n`` messages of every room, newest first."""
    return _page(chat_message, chat_room, [F.col("created_at").desc(), F.col("message_id").desc()], n)


def message_page_before(chat_message: DataFrame, chat_room: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """The page before each room's newest page (cursor: its oldest message)."""
    latest = message_page_latest(chat_message, chat_room, n)
    cursor = (latest.groupBy("room_id").agg(F.max(F.struct("page_pos", "message_id")).alias("_c"))
              .select("room_id", F.col("_c.message_id").alias("_cursor")))
    rows = with_room(chat_message, cursor).filter(F.col("message_id") < F.col("_cursor"))
    return _page(rows, chat_room, [F.col("created_at").desc(), F.col("message_id").desc()], n)


def message_page_after(chat_message: DataFrame, chat_room: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """The page after each room's first message id, oldest first."""
    cursor = chat_message.groupBy("room_id").agg(F.min("message_id").alias("_cursor"))
    rows = with_room(chat_message, cursor).filter(F.col("message_id") > F.col("_cursor"))
    return _page(rows, chat_room, [F.col("created_at").asc(), F.col("message_id").asc()], n, always_more=False)


def room_message_counts(chat_room: DataFrame, chat_message: DataFrame) -> DataFrame:
    """Messages per room and how many each side has not seen yet.

    Messages meet their room's last-seen times in many tasks (see ``with_room``) and
    are counted there before the counts of a room come together; rooms without
    messages are added back with zeros.
    """
    msgs = chat_message.select("room_id", "message_id", seoul_wall_time(F.col("created_at")).alias("t"))
    seen = chat_room.select(F.col("chat_room_id").alias("room_id"), "influencer_last_seen",
                            "advertiser_last_seen")

    def unseen(last: str) -> Column:
        hit = F.col(last).isNull() | (F.col("t") > F.col(last))
        return F.sum(F.when(hit, 1).otherwise(0)).cast("bigint")

    counts = with_room(msgs, seen).groupBy("room_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("message_count"),
        unseen("influencer_last_seen").alias("unseen_by_influencer"),
        unseen("advertiser_last_seen").alias("unseen_by_advertiser"))
    rooms = chat_room.select("chat_room_id")
    out = rooms.join(counts, rooms["chat_room_id"] == counts["room_id"], "left")
    return out.select("chat_room_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                        for c in ("message_count", "unseen_by_influencer",
                                                  "unseen_by_advertiser")])


# ---------------------------------------------------------------- reference SQL

ROOM_LIST_SQL = """
WITH m AS (SELECT room_id, user_role, timezone('Asia/Seoul', created_at) AS t FROM chat_message),
s AS (SELECT room_id, MAX(t) AS last_message_time,
             MAX(CASE WHEN user_role <> 'INFLUENCER' THEN t END) AS not_infl,
             MAX(CASE WHEN user_role <> 'ADVERTISER' THEN t END) AS not_adv FROM m GROUP BY room_id)
SELECT r.chat_room_id, 'INFLUENCER' AS role, r.influencer_id AS user_id, s.last_message_time,
       r.influencer_last_seen IS NULL OR COALESCE(s.not_infl > r.influencer_last_seen, FALSE) AS has_unread
FROM chat_room r JOIN s ON s.room_id = r.chat_room_id WHERE r.influencer_deleted = FALSE
UNION ALL
SELECT r.chat_room_id, 'ADVERTISER', r.advertiser_id, s.last_message_time,
       r.advertiser_last_seen IS NULL OR COALESCE(s.not_adv > r.advertiser_last_seen, FALSE)
FROM chat_room r JOIN s ON s.room_id = r.chat_room_id
WHERE r.advertiser_deleted = FALSE AND r.influencer_id IN (SELECT influencer_id FROM influencer)
"""

_PAGE_COLUMNS = """room_id, CAST(page_pos AS INTEGER) AS page_pos, message_id, sender_id, user_role,
  content, message_type, created_at"""

MESSAGE_PAGE_LATEST_SQL = f"""
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY created_at DESC, message_id DESC) AS page_pos
  FROM chat_message WHERE room_id IN (SELECT chat_room_id FROM chat_room))
SELECT {_PAGE_COLUMNS}, MAX(page_pos) OVER (PARTITION BY room_id) = $n AS has_more
FROM p WHERE page_pos <= $n
"""

MESSAGE_PAGE_BEFORE_SQL = f"""
WITH m AS (SELECT * FROM chat_message WHERE room_id IN (SELECT chat_room_id FROM chat_room)),
l AS (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY created_at DESC, message_id DESC) AS rn
      FROM m),
c AS (SELECT room_id, arg_max(message_id, rn) AS cursor FROM l WHERE rn <= $n GROUP BY room_id),
p AS (SELECT m.*, row_number() OVER (PARTITION BY m.room_id ORDER BY created_at DESC, message_id DESC)
             AS page_pos
      FROM m JOIN c USING (room_id) WHERE m.message_id < c.cursor)
SELECT {_PAGE_COLUMNS}, MAX(page_pos) OVER (PARTITION BY room_id) = $n AS has_more
FROM p WHERE page_pos <= $n
"""

MESSAGE_PAGE_AFTER_SQL = f"""
WITH m AS (SELECT * FROM chat_message WHERE room_id IN (SELECT chat_room_id FROM chat_room)),
c AS (SELECT room_id, MIN(message_id) AS cursor FROM m GROUP BY room_id),
p AS (SELECT m.*, row_number() OVER (PARTITION BY m.room_id ORDER BY created_at, message_id) AS page_pos
      FROM m JOIN c USING (room_id) WHERE m.message_id > c.cursor)
SELECT {_PAGE_COLUMNS}, FALSE AS has_more FROM p WHERE page_pos <= $n
"""

ROOM_MESSAGE_COUNTS_SQL = """
SELECT r.chat_room_id, COUNT(m.room_id)::BIGINT AS message_count,
       SUM(CASE WHEN m.room_id IS NOT NULL AND (r.influencer_last_seen IS NULL
                OR timezone('Asia/Seoul', m.created_at) > r.influencer_last_seen) THEN 1 ELSE 0 END)::BIGINT
         AS unseen_by_influencer,
       SUM(CASE WHEN m.room_id IS NOT NULL AND (r.advertiser_last_seen IS NULL
                OR timezone('Asia/Seoul', m.created_at) > r.advertiser_last_seen) THEN 1 ELSE 0 END)::BIGINT
         AS unseen_by_advertiser
FROM chat_room r LEFT JOIN chat_message m ON m.room_id = r.chat_room_id GROUP BY r.chat_room_id
"""
