"""Comment sentiment of every content, by a classifier learnt from comments that readers have labelled.

Everything runs as DataFrame expressions and Spark ML.  Words are counted under hashed
numbers, so no dictionary is collected, and a logistic regression weighs them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.files import latest_per_key
from creatorlens.operators.topk import top_k
from creatorlens.plans.normalize import video_comment_documents
from creatorlens.session import checkpoint_root

MODEL_VERSION = "word-regression-1"
# Examples kept of each side, and keywords of a content.
EXAMPLES, KEYWORDS = 5, 5
# Labelled comments that are learned from at most, in expectation.
SAMPLE = 500_000
WORD_NUMBERS = 1 << 18


def words(text: Column) -> Column:
    """The words of a comment in lower case; none for a null text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def post_comments(comment_payload: DataFrame) -> DataFrame:
    """``content_id, comment_id, text, fetched_at`` of the fetched post comments, each as fetched last."""
    found = comment_payload.where("error is null and request_error_messages is null and id is not null and id <> ''")
    return latest_per_key(found, ["content_id", "id"], ["fetched_at"], ["text"]).withColumnRenamed("id", "comment_id")


def video_comments(video_payload: DataFrame, content: DataFrame) -> DataFrame:
    """The same of the comments on stored videos; markers of disabled comments are none."""
    documents = video_comment_documents(video_payload.where("comments_status = 'ok'"), keep=("fetched_at",))
    each = documents.select("external_content_id", "fetched_at", F.explode("comments").alias("c")).select(
        "external_content_id", "fetched_at", F.col("c.external_comment_id").alias("comment_id"), F.col("c.text").alias("text"))
    last = latest_per_key(each.where("comment_id is not null"), ["external_content_id", "comment_id"], ["fetched_at"], ["text"])
    videos = content.where("platform_type_id = 'YOUTUBE'").groupBy("external_content_id").agg(F.min("content_id").alias("content_id"))
    return last.join(videos, "external_content_id").select("content_id", "comment_id", "fetched_at", "text")


def agreed_labels(comment_label: DataFrame) -> DataFrame:
    """``comment_id, label`` (1 positive, 0 negative): what most of a comment's labels say; evenly split ones are left out."""
    positive = F.avg((F.col("sentiment") == "POSITIVE").cast("double"))
    return (comment_label.where("sentiment is not null").groupBy(F.col("external_comment_id").alias("comment_id"))
            .agg(positive.alias("share")).where("share <> 0.5")
            .select("comment_id", (F.col("share") > 0.5).cast("double").alias("label")))


def train(comments: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> PipelineModel | None:
    """A classifier from ``comments`` (``comment_id, text``) and their agreed ``labels``; None without both kinds.

    Of more than ``sample`` labels an even part is taken, chosen by hash.
    """
    part = min(1.0, sample / max(1, labels.count()))
    taken = labels.where(F.pmod(F.xxhash64("comment_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    checkpoint_root(comments.sparkSession)
    rows = (comments.groupBy("comment_id").agg(F.max("text").alias("text")).join(taken, "comment_id")
            .select(words(F.col("text")).alias("words"), "label").checkpoint())
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_NUMBERS, binary=True),
        LogisticRegression(regParam=0.02, maxIter=50),
    ]).fit(rows)


def scored(comments: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``comments`` with ``positive``, the probability that a comment is; 0.5 without a model."""
    told = comments.withColumn("words", words(F.col("text")))
    if model is None:
        return told.withColumn("positive", F.lit(0.5))
    return model.transform(told).withColumn("positive", vector_to_array("probability")[1]).select(*told.columns, "positive")


def keywords(comments: DataFrame) -> DataFrame:
    """``content_id, keywords``: the words that more of a content's comments use than others' do.

    A word weighs the number of the content's comments that have it, times the logarithm of
    the share of contents that do not talk about it.
    """
    used = (comments.select("content_id", F.explode(F.array_distinct("words")).alias("word")).where(F.length("word") > 1)
            .groupBy("content_id", "word").agg(F.count("*").alias("uses")))
    spread = used.groupBy("word").agg(F.count("*").alias("contents"))
    total = max(1, comments.select("content_id").distinct().count())
    weighed = used.join(spread, "word").withColumn("weight", F.col("uses") * F.log((1.0 + total) / F.col("contents")))
    best = top_k(weighed, ["content_id"], [F.desc("weight"), F.asc("word")], KEYWORDS, "place")
    listed = F.sort_array(F.collect_list(F.struct("place", "word")))
    return best.groupBy("content_id").agg(F.transform(listed, lambda w: w["word"]).alias("keywords"))


def comment_sentiment(comment_payload: DataFrame, video_payload: DataFrame, content: DataFrame, comment_label: DataFrame) -> DataFrame:
    """One row for every stored content with comments.

    ``positive_comments`` and ``negative_comments`` are the surest EXAMPLES of each side, surest
    first; ``like_score`` is the percentage of positive comments among those with a word, null
    without one.  ``snapshot_date`` is the day of the last fetch (UTC).
    """
    checkpoint_root(content.sparkSession)
    comments = post_comments(comment_payload).unionByName(video_comments(video_payload, content))
    model = train(comments, agreed_labels(comment_label))
    rows = scored(comments, model).checkpoint()
    said = rows.where(F.size("words") > 0).withColumn("side", F.when(F.col("positive") >= 0.5, "positive").otherwise("negative"))
    surest = top_k(said.select("content_id", "side", "comment_id", "text", F.abs(F.col("positive") - 0.5).alias("sure")),
                   ["content_id", "side"], [F.desc("sure"), F.asc("comment_id")], EXAMPLES, "place")

    def examples(side: str) -> Column:
        listed = F.sort_array(F.collect_list(F.when(F.col("side") == side, F.struct("place", "text"))))
        return F.transform(listed, lambda c: c["text"]).alias(f"{side}_comments")

    totals = rows.groupBy("content_id").agg(
        F.count("*").alias("comment_count"), F.count_if((F.size("words") > 0) & (F.col("positive") >= 0.5)).alias("positive_count"),
        F.count_if(F.size("words") > 0).alias("said_count"),
        F.to_date(F.to_utc_timestamp(F.max("fetched_at"), F.current_timezone())).alias("snapshot_date"))
    none = F.array().cast("array<string>")
    found = (totals.join(surest.groupBy("content_id").agg(examples("positive"), examples("negative")), "content_id", "left")
             .join(keywords(rows), "content_id", "left"))
    score = F.round(100.0 * F.col("positive_count") / F.when(F.col("said_count") > 0, F.col("said_count")), 2)
    named = F.coalesce("keywords", none)
    summary = F.concat(F.col("positive_count"), F.lit(" of "), F.col("said_count"), F.lit(" comments are positive"),
                       F.when(F.size(named) > 0, F.concat(F.lit("; most named: "), F.array_join(named, ", "))).otherwise(""))
    return found.select(
        "content_id", F.coalesce("positive_comments", none).alias("positive_comments"),
        F.coalesce("negative_comments", none).alias("negative_comments"), "comment_count", score.alias("like_score"),
        summary.alias("summary_text"), named.alias("keywords"), F.lit(MODEL_VERSION).alias("model_version"), "snapshot_date")
