"""Account-connection requests: skip, restore, insert, reject, duplicate."""

import datetime as dt

from creatorlens.plans.merge import merge_account_requests
from creatorlens.sources.schemas import INFLUENCER, PLATFORM_ACCOUNT

T0 = dt.datetime(2025, 1, 1)


def test_request_outcomes(spark):
    accounts = spark.createDataFrame([
        (1, 10, "YOUTUBE", "UC1", "old1", "u1", 501, 2, "summary", False, None, T0, T0),
        (2, 10, "YOUTUBE", "UC2", "old2", "u2", 502, 2, "summary", True, T0, T0, T0),
        (3, 10, "YOUTUBE", "UC2", "older2", "u2", 503, 2, "summary", True, T0, T0, T0),
        (4, 11, "INSTAGRAM", "IG1", "x", "u", None, 3, None, True, T0, T0, T0),
    ], PLATFORM_ACCOUNT)
    people = spark.createDataFrame([
        (10, "GOOGLE", "m10", "a", None, None, None, None, None, False, None, T0, T0),
        (11, "GOOGLE", "m11", "b", None, None, None, None, None, True, T0, T0, T0),
    ], INFLUENCER)
    # Made-up connection requests for the test.
    requests = spark.createDataFrame([
        (1, 10, "YOUTUBE", "UC1", "n1", "u", 1, None, T0),          # active duplicate -> skipped
        (2, 10, "YOUTUBE", "UC2", "n2", None, 4, None, T0),         # deleted -> newest (3) restored
        (3, 10, "INSTAGRAM", "IG9", "n9", None, 5, 900, T0),        # new -> inserted
        (4, 10, "INSTAGRAM", "IG9", "n9b", "x", 5, None, T0 + dt.timedelta(seconds=1)),  # duplicate
        (5, 11, "INSTAGRAM", "IG1", "n", "u", 3, None, T0),         # deleted influencer -> rejected
        (6, 10, "YOUTUBE", "UC1", "n1b", "u", 1, None, T0),         # same second, larger id -> duplicate
        (7, 10, "OTHER", "X1", "x", "u", 1, None, T0),              # unknown platform -> rejected
    ], "account_connection_request_id long, influencer_id long, platform_type_id string, external_account_id string, "
       "account_nickname string, account_url string, category_type_id long, "
       "account_profile_image_id long, requested_at timestamp_ntz")
    merged, outcomes = merge_account_requests(accounts, people, requests, 100)
    out = {(r["external_account_id"], r["account_nickname"]): r["outcome"] for r in outcomes.collect()}
    assert out == {("UC1", "n1"): "skipped", ("UC2", "n2"): "restored", ("IG9", "n9"): "inserted",
                   ("IG9", "n9b"): "duplicate", ("IG1", "n"): "rejected",
                   ("UC1", "n1b"): "duplicate", ("X1", "x"): "rejected"}
    rows = {r["platform_account_id"]: r for r in merged.collect()}
    assert len(rows) == 5
    r3 = rows[3]
    assert (r3.is_deleted, r3.account_nickname, r3.account_url, r3.category_type_id,
            r3.account_profile_image_id, r3.summary_text, r3.deleted_at, r3.created_at) == \
        (False, "n2", "", 4, 503, None, T0, T0)
    assert rows[2].is_deleted and rows[2].account_nickname == "old2"
    new = rows[100]
    assert (new.influencer_id, new.external_account_id, new.account_url, new.account_profile_image_id,
            new.is_deleted) == (10, "IG9", "", 900, False)
    assert rows[1].summary_text == "summary" and rows[4].is_deleted
