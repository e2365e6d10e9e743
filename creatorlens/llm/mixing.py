"""Mix sources of documents to target weights.

Each source gets a target number of words.  A source below its target is
repeated whole, and the last, partial copy takes the documents whose hash lies
under a threshold.  The threshold comes from histograms of words by source and
hash prefix: the bucket in which the running sum passes the budget is refined
by the next bits of the hash, until a bucket holds single documents.  Nothing
is sorted and no document list is held anywhere; a histogram has at most
2**BITS rows a source, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
# Bits of the hash that one histogram resolves, and the number of histograms.
BITS = 12
LEVELS = 5
HASH_BITS = BITS * LEVELS


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position(key: Column) -> Column:
    """A document's fixed place in 0 .. 2**HASH_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   most_copies: int = 3) -> DataFrame:
    """Words to take of each source: ``mix_source, source_size, target``.

    ``sizes`` has ``mix_source`` and ``size``.  Sources in code-point order,
    null last, take the weights in turn and share the sum of all sizes.  No
    target exceeds ``most_copies`` times its source; what is cut off goes to
    the other sources by weight.  That fixed point is
    ``least(most_copies * source_size, level * weight)`` for one common level,
    found from running sums over the sources in the order in which they reach
    their limit.  The windows hold one row a source, never a document.
    """
    totals = sizes.groupBy("mix_source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most_copies
    everything = Window.partitionBy()
    reached = Window.orderBy(limit / F.col("weight"), F.col("mix_source").asc_nulls_last())
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    onward = reached.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if every source before this one is at its limit and the rest share what is left.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    fits = F.when(level <= limit / F.col("weight"), level)
    # Sources that reach their limit come first; after them the level only falls.
    return (totals.withColumn("weight", weight)
            .withColumn("level", fits)
            .withColumn("level", F.max("level").over(everything))
            .select("mix_source", "source_size",
                    F.least(limit.cast("double"),
                            F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")))


def copy_plan(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
              most_copies: int = 3) -> DataFrame:
    """How often to take the documents of each source.

    ``sizes`` has ``mix_source``, ``place`` (see ``position``) and ``size``, one
    row a document.  Adds to ``source_targets``: ``copies`` (of every document)
    and ``cutoff`` (documents placed below it are taken once more).
    """
    targets = source_targets(sizes, weights, most_copies)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (targets.withColumn("copies", F.least(F.floor(share), F.lit(most_copies)).cast("int"))
             .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
             .withColumn("prefix", F.lit(0).cast("long")).withColumnRenamed("mix_source", "of_source"))
    kept = ["of_source", "source_size", "target", "copies"]
    running = Window.partitionBy("of_source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        # One row a source, stored: Spark sees its size and broadcasts it only if it is small.
        state = staged(state, "mix-plan")
        inside = F.shiftright("place", HASH_BITS - BITS * (level - 1)) == F.col("prefix")
        state = (sizes.join(state, F.col("mix_source").eqNullSafe(F.col("of_source")) & inside)
                 .groupBy(*kept, "budget", F.shiftright("place", HASH_BITS - BITS * level).alias("bucket"))
                 .agg(F.sum("size").alias("words"))
                 .withColumn("reached", F.sum("words").over(running))
                 # Buckets up to the one that passes the budget; the last of these is refined.
                 .where(F.col("reached") - F.col("words") <= F.col("budget"))
                 .groupBy(*kept, "budget")
                 .agg(F.max_by(F.struct("bucket", "words", "reached"), "bucket").alias("last"))
                 .select(*kept, (F.col("budget") - F.col("last.reached") + F.col("last.words")).alias("budget"),
                         F.col("last.bucket").alias("prefix"), F.col("last.words").alias("words")))
    # What is left is one document (or rows that share a key): take it if that comes nearer.
    nearer = (F.col("budget") * 2 >= F.col("words")) & (F.col("budget") > 0)
    return staged(state.select(F.col("of_source").alias("mix_source"), *kept[1:],
                               (F.col("prefix") + nearer.cast("long")).alias("cutoff")), "mix-plan")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
        key: str = "doc_id", text: str = "text", source: str = "source",
        sizes: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``mix_source_size``, ``mix_target`` and ``mix_copies`` (0 to ``most_copies``).

    Null texts count no words; documents without words are taken as their hash
    falls.  A null source is a source of its own.  Rows that repeat a key are
    taken or left together.  Reruns give the same copies.  ``sizes`` may hand in
    a stored table of (``mix_source``, ``place``, ``size``) made from the same
    documents.
    """
    if sizes is None:
        sizes = staged(document_sizes(docs, key, text, source), "mix-sizes")
    plan = copy_plan(sizes, weights, most_copies)
    plan = plan.select([F.col(c).alias(f"_mix_{c}") for c in plan.columns])
    once_more = (position(F.col(key)) < F.col("_mix_cutoff")).cast("int")
    return (docs.join(plan, F.col(source).eqNullSafe(F.col("_mix_mix_source")), "left")
            .select(*[docs[c] for c in docs.columns], F.col("_mix_source_size").alias("mix_source_size"),
                    F.col("_mix_target").alias("mix_target"),
                    F.coalesce(F.least(F.col("_mix_copies") + once_more, F.lit(most_copies)),
                               F.lit(0)).alias("mix_copies")))


def document_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   source: str = "source") -> DataFrame:
    """The source, hash place and number of words of each document, beside its key."""
    return docs.select(F.col(key).alias("mix_key"), F.col(source).alias("mix_source"),
                       position(F.col(key)).alias("place"), word_count(F.col(text)).alias("size"))


def take(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
         key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).alias("source"))
    mixed = mix(rows, weights, most_copies, "key", "text", "source").where("mix_copies > 0")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).select("doc.*")
