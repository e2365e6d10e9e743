"""Edge cases of the daily jobs and chat reads on small hand-made tables."""

import datetime as dt

import pytest

from creatorlens.plans import chat, insights, rankings
from creatorlens.sources.schemas import (CATEGORY_TYPE, CHAT_MESSAGE, CHAT_ROOM, CONTENT, INFLUENCER,
                                         PLATFORM_ACCOUNT, RAW_ACCOUNT, RAW_CONTENT)

D = dt.date(2025, 3, 1)          # a 1st: the day before is also the previous month end
Y = dt.date(2025, 2, 28)
T = dt.datetime(2025, 3, 1, 1, 0, 0)
NOW = dt.datetime(2025, 1, 1)


def content_file(name, day, nick, ext, views, likes=None, comments=None, ctype="VIDEO_LONG",
                 tags=None, crawled=T):
    return (f"raw_data/youtube/content/{name}", "youtube", day, nick, ext, "YOUTUBE", ctype, "t", "d",
            60, "u", None, tags, views, likes, comments, None, crawled)


def account_file(name, day, nick, cat, followers, crawled="2025-03-01T01:00:00"):
    return (f"raw_data/youtube/platform_account/{name}", "youtube", day, "UC" + str(nick), nick, cat,
            "u", followers, 1, crawled, None)


def account(pid, nick, influencer=1, platform="YOUTUBE"):
    return (pid, influencer, platform, f"UC{pid}", nick, "u", None, 1, None, False, None, NOW, NOW)


@pytest.fixture(scope="module")
def tables(spark):
    # Crawl files and accounts made up for the test.
    raw = spark.createDataFrame([
        content_file("a1", D, "alice", "v1", None, 5, None, tags=["ok", "x", None, "ok"]),
        content_file("a1", D, "alice", "v1", None, 5, None, tags=["ok", "x", None, "ok"]),  # copy
        content_file("a2", D, "alice", "v2", 100, 20, 0, tags=None),
        content_file("b1", D, "bob", "v3", 0, 0, 0, ctype="VIDEO_SHORT"),
        content_file("b0", Y, "bob", "v3", 50, 1, 0, ctype="VIDEO_SHORT"),       # falling total
        content_file("n1", D, None, "v4", 10),
        content_file("c1", D, "carol", "v5", 30, 1, 1),
        content_file("c0", Y, "carol", "v5", 10, 1, 1),
    ], RAW_CONTENT)
    accounts = spark.createDataFrame([
        account_file("a", D, "alice", "푸드", 10),
        account_file("a-late", D, "alice", "푸드", 12, crawled="2025-03-01T09:00:00"),
        account_file("b", D, "bob", None, 7),
        account_file("c", D, "carol", "푸드", None),
        account_file("c0", Y, "carol", "푸드", 3),
        account_file("n", D, None, None, 99),
    ], RAW_ACCOUNT)
    stored = spark.createDataFrame([account(1, "alice"), account(2, "bob"), account(3, "carol")],
                                   PLATFORM_ACCOUNT)
    cats = spark.createDataFrame([(3, "푸드")], CATEGORY_TYPE)
    content = spark.createDataFrame([], CONTENT)
    return raw, accounts, stored, cats, content


def test_account_insight_rules(tables):
    raw, accounts, stored, _, _ = tables
    rows = {r.account_nickname: r for r in
            insights.account_insight(raw, accounts, stored, "youtube", D).collect()}
    a, b = rows["alice"], rows["bob"]
    # null views count as 0, the copy counts once, followers from the latest file
    assert (a.total_views, a.total_likes, a.total_comments, a.total_contents, a.total_followers) == \
        (100, 25, 0, 2, 12)
    assert a.like_score == 100.0          # 25 % engagement is over the cap
    assert b.like_score == 0.0            # zero views
    assert rows["carol"].total_followers is None
    assert None not in rows               # null nickname never forms a row


def test_type_insight_first_of_month(tables):
    raw, _, stored, _, _ = tables
    rows = {r.platform_account_id: r for r in insights.type_insight(raw, stored, "youtube", D).collect()}
    bob = rows[2]
    assert (bob.today_views, bob.raw_today_views, bob.month_views, bob.raw_month_views) == (0, -50, 0, -50)
    carol = rows[3]
    assert (carol.today_views, carol.month_views, carol.today_contents) == (20, 20, 0)


def test_rankings_null_category_and_deltas(tables):
    raw, accounts, stored, cats, content = tables
    pop = rankings.popular_content(raw, accounts, content, cats, "youtube", D).collect()
    assert {r.account_nickname for r in pop} == {"alice", "carol"}   # bob's category is null
    infl = rankings.popular_influencer(accounts, stored, cats, "youtube", D).collect()
    groups = {(r.category_name, r.account_nickname) for r in infl}
    assert (None, "bob") in groups and (None, None) in groups        # null category ranks too
    trend = {r.external_content_id: r.view_delta for r in
             rankings.trending_content(raw, accounts, content, cats, "youtube", D).collect()}
    assert trend == {"v5": 20, "v1": 0, "v2": 0}                      # no yesterday file -> 0
    ti = {r.account_nickname: r.follower_delta for r in
          rankings.trending_influencer(accounts, stored, cats, "youtube", D).collect()}
    assert ti["carol"] is None and ti["alice"] == 0 and ti[None] == 0


def test_keywords_drop_short_and_null(tables):
    raw = tables[0]
    rows = [(r.keyword, r.frequency) for r in rankings.keyword_trend(raw, "youtube", D).collect()]
    assert rows == [("ok", 2)]


def test_chat_unread_and_short_pages(spark):
    rooms = spark.createDataFrame([
        (1, 10, 20, None, dt.datetime(2025, 1, 1, 18, 0), False, None, False, None, NOW),
        (2, 10, 21, dt.datetime(2025, 1, 1, 9, 0), None, False, None, True, NOW, NOW),
        (3, 10, 22, None, None, False, None, False, None, NOW),
    ], CHAT_ROOM)
    # Chat messages made up for the test.
    msgs = spark.createDataFrame([
        ("m1", 1, 10, "INFLUENCER", "hi", "TEXT", dt.datetime(2025, 1, 1, 8, 0), None, None, None),
        ("m2", 1, 20, "ADVERTISER", "yo", "TEXT", dt.datetime(2025, 1, 1, 8, 30), None, None, None),
        ("m3", 2, 21, "ADVERTISER", "x", "TEXT", dt.datetime(2025, 1, 1, 0, 30), None, None, None),
    ], CHAT_MESSAGE)
    people = spark.createDataFrame([(10, "G", "m", "n", None, None, None, None, None, False, None, NOW, NOW)],
                                   INFLUENCER)
    got = {(r.chat_room_id, r.role): r for r in chat.room_list(rooms, msgs, people).collect()}
    # room 3 has no message; room 2's advertiser side is deleted
    assert set(got) == {(1, "INFLUENCER"), (1, "ADVERTISER"), (2, "INFLUENCER")}
    assert got[(1, "INFLUENCER")].has_unread is True                  # never seen
    # 08:30 UTC is 17:30 in Seoul, before the advertiser's 18:00 last-seen
    assert got[(1, "ADVERTISER")].has_unread is False
    assert str(got[(1, "ADVERTISER")].last_message_time) == "2025-01-01 17:30:00"
    # 00:30 UTC is 09:30 in Seoul, after the influencer's 09:00 last-seen
    assert got[(2, "INFLUENCER")].has_unread is True
    page = chat.message_page_latest(msgs, rooms, n=2).collect()
    assert {(r.room_id, r.page_pos, r.message_id, r.has_more) for r in page} == \
        {(1, 1, "m2", True), (1, 2, "m1", True), (2, 1, "m3", False)}
    counts = {r.chat_room_id: r for r in chat.room_message_counts(rooms, msgs).collect()}
    assert (counts[1].message_count, counts[1].unseen_by_influencer, counts[1].unseen_by_advertiser) == (2, 2, 0)
    assert (counts[3].message_count, counts[3].unseen_by_influencer) == (0, 0)


def test_a_missing_table_is_an_error(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from creatorlens.sources.tables import Tables

    with pytest.raises(AnalysisException):
        Tables(spark, str(tmp_path)).platform_account.count()
