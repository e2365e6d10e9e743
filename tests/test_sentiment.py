"""Comment sentiment: accuracy on labels held out, and the row of each content."""

from pyspark.sql import functions as F

from creatorlens import jobs
from creatorlens.plans import sentiment
from creatorlens.sources.tables import Tables
from tests.conftest import data_dir


def test_held_out_labels(spark):
    t = Tables(spark, data_dir("sf0.1"))
    labels, comments = sentiment.agreed_labels(t.comment_label), sentiment.post_comments(t.comment_payload)
    held_out = F.crc32("comment_id") % 5 == 0
    model = sentiment.train(comments, labels.where(~held_out))
    told = comments.join(labels.where(held_out), "comment_id").where(F.size(sentiment.words(F.col("text"))) > 2)
    found = sentiment.scored(told, model).select("label", "positive").collect()
    assert sum((r.positive >= 0.5) == (r.label == 1) for r in found) >= 0.75 * len(found)


def test_rows_of_contents(spark):
    """Made-up comments: one word for each side, an error item, a blank comment, and labels that disagree."""
    item = "content_id long, id string, text string, fetched_at timestamp, error string, request_error_messages array<string>"
    rows = [(c, f"{c}-{i}", ("good" if i % 3 else "bad") + f" talk {i}", c * 60, None, None) for c in (1, 2) for i in range(9)]
    rows += [(1, "1-0", "bad talk again", 99, None, None), (3, "3-0", " ", 5, None, None), (4, None, None, 5, "gone", None)]
    rows = spark.createDataFrame([(c, i, t, None, e, m) for c, i, t, _, e, m in rows], item).withColumn("fetched_at", F.lit("2025-03-04").cast("timestamp"))
    labels = [(f"2-{i}", "POSITIVE" if i % 3 else "NEGATIVE") for i in range(9)] + [("1-1", "POSITIVE"), ("1-1", "NEGATIVE"), ("9-9", "POSITIVE")]
    labels = spark.createDataFrame(labels, "external_comment_id string, sentiment string")
    t = Tables(spark, data_dir("sf0.001"))
    for known in (labels, labels.limit(0)):
        found = {r.content_id: r for r in sentiment.comment_sentiment(rows, t.video_payload.limit(0), t.content, known).collect()}
        assert sorted(found) == [1, 2, 3] and found[3].like_score is None and found[3].keywords == []
    found = {r.content_id: r for r in sentiment.comment_sentiment(rows, t.video_payload.limit(0), t.content, labels).collect()}
    assert found[2].comment_count == 9 and found[2].like_score == 66.67
    assert len(found[2].negative_comments) == 3 and all(c.startswith("bad") for c in found[2].negative_comments)
    assert len(found[2].positive_comments) == 5 and all(c.startswith("good") for c in found[2].positive_comments)


def test_every_commented_content_has_a_row(spark):
    t = Tables(spark, data_dir("sf0.001"))
    found = jobs.comment_sentiment(spark, data_dir("sf0.001"))
    ids = [r.content_id for r in found.collect()]
    assert len(ids) == len(set(ids)) and set(ids) >= {r.content_id for r in sentiment.post_comments(t.comment_payload).collect()}
