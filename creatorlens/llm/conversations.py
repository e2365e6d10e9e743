"""Find and repair broken turn structure in conversations.

A sound conversation has an optional system message, then user and assistant
messages in turn, none of them blank, repeated or cut off.  Every conversation
gets the cheapest edits that make it so: keep a message, give it the other role,
delete it, or insert an empty one.  A depth-first branch and bound finds them.

Messages are read in two sorted streams, so no task holds a conversation's texts:
the first carries only what the search needs, the second applies the edits.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACE = r"\x20\x09-\x0D"
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
# Faults of a message; only the first that applies counts.
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
# Where a repaired conversation stands: nothing yet, or after a system, user or assistant message.
# A message's first letter has the number of the state it leads to; 0 stands for any other letter.
LETTERS = "?sua"
FOLLOWS = ((1, 2), (2,), (3,), (2,))
NEXT_TURN = (2, 2, 3, 2)
ROLES = (None, "system", "user", "assistant")
# The least cost of ending well from each state.
ENDING = (0, 2 * INSERT_COST, INSERT_COST, 0)
# Conversations up to this many messages are looked up when their like has been repaired before.
SHORT = 64
# Repaired messages that leave a task at a time.
BLOCK = 1000


def edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a message of kind ``code``: letter, cost and the state after it."""
    fault, letter = divmod(code, 4)
    found = [("D", DELETE_COST, state)]
    if fault in (FINE, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if letter in FOLLOWS[state]:
            found.append(("K", extra, letter))
        found.append(("R", REROLE_COST + extra, NEXT_TURN[state]))
    return found


@functools.cache
def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state ahead of a message, given the costs behind it."""
    costs = [min(cost + after[to] for _, cost, to in edits(code, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[NEXT_TURN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def suffix_bounds(codes: bytes) -> tuple[list[tuple[int, ...]], array]:
    """What repairing the rest costs at least, from each message and state.

    The bound of message ``i`` and a state is ``bounds[i][state] + base[i]``; few
    different tuples occur, so a long conversation holds little more than ``base``.
    """
    bounds, base = [ENDING] * (len(codes) + 1), array("q", bytes(8 * (len(codes) + 1)))
    for i in range(len(codes) - 1, -1, -1):
        costs = costs_before(codes[i], bounds[i + 1])
        least = min(costs)
        bounds[i], base[i] = tuple(c - least for c in costs), base[i + 1] + least
    return bounds, base


def search(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equal costs the letters first in ASCII order.

    The stack holds prefixes that are still open.  Of a prefix's continuations the
    one with the lowest bound is taken first, then the first letter, so whatever is
    found later must be cheaper to win.  ``opened`` has the least cost at which each
    message and state was reached: a prefix that comes there later without being
    cheaper is worse.  The search ends when no open prefix can beat the best repair.
    """
    bounds, base = suffix_bounds(codes)
    n, path = len(codes), []
    best_cost, best = DELETE_COST * n + 1, ""
    opened = array("q", [best_cost]) * (4 * (n + 1))
    stack = [(0, 0, 0, 0, "")]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        if cost + base[at] + bounds[at][state] >= best_cost or cost >= opened[4 * at + state]:
            continue
        opened[4 * at + state] = cost
        del path[depth:]
        path.append(letter)
        if at == n and state in (0, 3):
            best_cost, best = cost, "".join(path)
            continue
        steps = [("I", cost + INSERT_COST, at, NEXT_TURN[state])]
        if at < n:
            steps += [(done, cost + more, at + 1, to) for done, more, to in edits(codes[at], state)]
        ranked = sorted(((spent + base[to_at] + bounds[to_at][to], done, spent, to_at, to) for done, spent, to_at, to in steps), reverse=True)
        stack += [(to_at, to, spent, depth + 1, done) for total, done, spent, to_at, to in ranked if total < best_cost]
    return best_cost, best


def summary(codes: bytes) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate and truncated messages, illegal neighbours, cost and letters of the repair."""
    kinds = np.frombuffer(codes, np.uint8)
    faults, letters = np.bincount(kinds >> 2, minlength=4), kinds & 3
    legal = sum(int(((letters[:-1] == a) & (letters[1:] == b)).sum()) for a, b in ((1, 2), (2, 3), (3, 2)))
    return (int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]), max(0, len(codes) - 1) - legal, *search(codes))


@functools.lru_cache(maxsize=1 << 16)
def known_summary(codes: bytes) -> tuple[int, int, int, int, int, str]:
    """``summary`` for short conversations, of which many are alike."""
    return summary(codes)


def messages(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The messages under plain names, without nulls in roles and texts, and what orders equal turns."""
    named = rows.select(F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("key"),
                        F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    return named.withColumns({"opening": F.left("text", F.lit(32)), "digest": F.sha2("text", 256)})


def with_key(found: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``found`` with the conversation keys as they were in ``rows``."""
    own = F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).cast(rows.schema[key].dataType)
    return found.select(own.alias(key), *[c for c in found.columns if c != "key"])


# Nulls come first.
ORDER = ["turn", "role", "opening", "digest"]


def assess(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Messages are taken by ``turn`` (nulls first), equal turns by role and text.
    Returns ``key``; ``gaps``, the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` (an earlier message has this role and text) and ``truncated``
    (does not end in ``.``, ``!`` or ``?``), counting only the first fault of a message;
    ``illegal``, the neighbours whose roles may not follow each other; and the repair's
    ``cost`` and ``audit``, one letter for each edit: K(eep), R(erole), D(elete), I(nsert).
    Blank and repeated messages have to be deleted.

    A null role or text counts as one space; messages with a null key form one
    conversation.  An empty table gives an empty result.
    """
    own_fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK)
                 .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED).otherwise(FINE))
    letter = F.instr(F.lit(LETTERS), F.left("role", F.lit(1))) - 1
    earlier = Window.partitionBy("key", "role", "digest").orderBy(*ORDER)
    marked = (messages(rows, key, turn, role, text)
              .select("key", "turn", "role", "opening", "digest", own_fault.alias("fault"), F.greatest(letter, F.lit(0)).alias("letter"))
              .withColumn("again", F.row_number().over(earlier) > 1)
              .withColumn("fault", F.when(F.col("again") & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))))
    ordered = (marked.repartition("key").sortWithinPartitions("key", *ORDER)
               .select("key", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("counted"),
                       (F.col("fault") * 4 + F.col("letter")).cast("tinyint").alias("kind")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, kinds, turns = None, [], []

        def ended() -> tuple:
            codes = b"".join(kinds)
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            return (current, gaps, *(known_summary if len(codes) <= SHORT else summary)(codes))

        for batch in batches:
            keys, numbers = batch["key"].to_numpy(object), batch["turn"].to_numpy()
            counted, codes = batch["counted"].to_numpy(), batch["kind"].to_numpy(np.uint8)
            cuts = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(keys)]) if len(keys) else ():
                if keys[a] != current:
                    if kinds:
                        found.append(ended())
                    current, kinds, turns = keys[a], [], []
                kinds.append(codes[a:b].tobytes())
                # Sorted, so a turn number is new when it differs from the one before.
                for number in numbers[a:b][counted[a:b]].tolist():
                    if not turns:
                        turns = [number, number, 1]
                    elif number != turns[1]:
                        turns = [turns[0], number, turns[2] + 1]
            yield pd.DataFrame(found, columns=columns)
        if kinds:
            yield pd.DataFrame([ended()], columns=columns)

    columns = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = ordered.mapInPandas(run, "key string, " + ", ".join(f"{c} bigint" for c in columns[1:-1]) + ", audit string")
    return with_key(found, rows, key)


def edited(lines: Iterable[tuple]) -> Iterator[tuple]:
    """Apply the edits to a stream of ``key, audit, role, text``, where each conversation's audit comes first."""
    current, audit, at, state, place = None, "", 0, 0, 0
    for own, plan, role, text in itertools.chain(lines, [(None, "", None, None)]):
        while audit[at:at + 1] == "I":
            state = NEXT_TURN[state]
            yield current, place, ROLES[state], ""
            at, place = at + 1, place + 1
        if plan is not None:
            current, audit, at, state, place = own, plan, 0, 0, 0
            continue
        done, at = audit[at], at + 1
        if done != "D":
            state = LETTERS.index(role[0]) if done == "K" else NEXT_TURN[state]
            yield current, place, role if done == "K" else ROLES[state], text
            place += 1


def repair(rows: DataFrame, assessed: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The messages ``key, place, role, text`` of every conversation after the edits that ``assess`` found.

    ``place`` counts from 0.  The messages of a conversation come together and in
    order; a conversation that loses all its messages has no rows.
    """
    told = messages(rows, key, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = assessed.select(F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("key"), "audit")
    both = told.unionByName(plans, allowMissingColumns=True)
    # Each conversation starts with its edits, so its texts can pass one by one.
    stream = (both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *ORDER)
              .select("key", "audit", "role", "text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = edited(line for batch in batches for line in zip(*(batch[c] for c in ("key", "audit", "role", "text"))))
        while block := list(itertools.islice(lines, BLOCK)):
            yield pd.DataFrame(block, columns=["key", "place", "role", "text"])

    return with_key(stream.mapInPandas(run, "key string, place bigint, role string, text string"), rows, key)


def digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, repaired_sha256``: SHA-256 of each conversation's ``role:text`` lines, from the result of ``repair``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            found = []
            for own, place, role, text in zip(*(batch[c] for c in ("key", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        found.append((current, digest.hexdigest()))
                    current, digest = own, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pd.DataFrame(found, columns=["key", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "repaired_sha256"])

    kind = repaired.schema[key].dataType
    return (repaired.select(F.col(key).cast("string").alias("key"), "place", "role", "text")
            .mapInPandas(run, "key string, repaired_sha256 string")
            .select(F.col("key").cast(kind).alias(key), "repaired_sha256"))
