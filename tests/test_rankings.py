from creatorlens import jobs
from creatorlens.plans import rankings
from creatorlens.plans.sql import bind
from tests.conftest import data_dir, duck
from tests.compare import assert_same

LATEST = "(SELECT max(dt) FROM raw_content WHERE platform = 'youtube')"
DAY = f"platform = 'youtube' AND snapshot_date = {LATEST}"


def test_popular_content_matches_sql(spark):
    folder = data_dir("sf0.01")
    df = jobs.popular_content(spark, folder)
    assert_same(df, duck(folder), bind(rankings.POPULAR_CONTENT_SQL, filter_raw=DAY))
