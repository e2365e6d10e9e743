import os

import duckdb
import pytest

from creatorlens.session import local_session

TABLES = [
    "raw_content", "raw_account", "video_payload", "channel_payload", "post_payload",
    "comment_payload", "platform_account", "influencer", "category_type", "content",
    "chat_room", "chat_message", "profile_payload", "account_connection_request",
    "content_comment_insight", "comment_label",
]


def data_dir(size: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
