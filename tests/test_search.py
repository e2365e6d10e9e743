"""Each filter of the influencer search, against the unfiltered result and the tables."""

import pytest

from creatorlens import jobs
from creatorlens.plans import search
from creatorlens.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def everything(spark):
    """All rows of the search, without the limit, and a way to search them."""
    t = Tables(spark, data_dir("sf0.001"))
    history = jobs.account_history(t).checkpoint() if spark.sparkContext.getCheckpointDir() else jobs.account_history(t)
    today = jobs.latest_crawl_day(t.raw_content)

    def find(**criteria):
        return search.influencer_search(t.influencer, t.platform_account, t.category_type, t.content, history, today,
                                        search.SearchFilter(**criteria), limit=1_000_000).collect()

    yesterday = {r.platform_account_id for r in history.collect() if (today - r.snapshot_date).days == 1 and r.total_followers is not None}
    typed = {(r.platform_account_id, r.content_type_id) for r in t.content.collect()}
    return find, find(), yesterday, typed


def test_filters(everything):
    find, rows, yesterday, typed = everything
    part = rows[0].account_nickname[1:4]
    middle = sorted(r.followers for r in rows if r.platform_account_id in yesterday)[len(yesterday & {r.platform_account_id for r in rows}) // 2]
    cases = [
        ({"keyword": f" {part.upper()} "}, lambda r: part.lower() in r.nickname.lower() or part.lower() in r.account_nickname.lower()),
        ({"platform": "youtube"}, lambda r: r.platform_type_id == "YOUTUBE"),
        ({"category": rows[0].category_name}, lambda r: r.category_name == rows[0].category_name),
        ({"content_type": "POST"}, lambda r: (r.platform_account_id, "POST") in typed),
        ({"min_followers": middle}, lambda r: r.platform_account_id in yesterday and r.followers >= middle),
        ({"max_followers": middle}, lambda r: r.platform_account_id in yesterday and r.followers <= middle),
        ({"keyword": "%_"}, lambda r: "%_" in r.nickname or "%_" in r.account_nickname),
        ({"keyword": "  ", "platform": ""}, lambda r: True),
    ]
    for criteria, fits in cases:
        assert [tuple(r)[1:] for r in find(**criteria)] == [tuple(r)[1:] for r in rows if fits(r)], criteria
