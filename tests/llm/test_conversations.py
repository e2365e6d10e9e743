import hashlib
import itertools
import random

from creatorlens.llm import conversations

SPACES = " \t\n\r\x0b\x0c"


def sound(roles):
    """Whether role letters are an optional s and then pairs of u and a; no message at all is sound too."""
    rest = roles.removeprefix("s")
    return not roles or bool(rest) and rest == "ua" * (len(rest) // 2)


def cheapest(messages):
    """Try all edits with up to two inserts at each place; letters, cost and repaired messages."""
    seen, options = set(), []
    for role, text in messages:
        end = text.strip(SPACES)[-1:]
        own = [("D", 3, [])]
        if end and (role, text) not in seen:
            more = end not in ".!?"
            own += [("K", more, [(role, text)])] + [("R", 2 + more, [(r, text)]) for r in ("user", "assistant")]
        seen.add((role, text))
        options.append(own)
    gaps = [("I" * n, 2 * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    found = []
    for edits in itertools.product(*itertools.chain.from_iterable((gaps, own) for own in options), gaps):
        out = [m for e in edits for m in e[2]]
        if sound("".join(r[:1] for r, _ in out)):
            found.append((sum(e[1] for e in edits), "".join(e[0] for e in edits), out))
    return min(found, key=lambda x: x[:2])


def test_repairs_are_the_cheapest_ones(spark):
    """Made-up conversations of random roles and texts against all possible edits."""
    pick = random.Random(5)
    talks = {i: [(pick.choice(["system", "user", "assistant", "tool"]), pick.choice(["Yes.", "No", " ", "Why?"]))
                 for _ in range(i % 4)] for i in range(60)}
    rows = spark.createDataFrame([(i, t, r, x) for i, talk in talks.items() for t, (r, x) in enumerate(talk)],
                                 "conv_id long, turn long, role string, text string")
    assessed = conversations.assess(rows)
    repaired = {}
    for r in conversations.repair(rows, assessed).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: (r.cost, r.audit, repaired.get(r.conv_id, [])) for r in assessed.collect()}
    assert found == {i: cheapest(talk) for i, talk in talks.items() if talk}
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digests(conversations.repair(rows, assessed)).collect()}
    assert digests == {i: hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest() for i, out in repaired.items()}


def test_long_conversations_take_time_in_proportion():
    kinds = bytes(random.Random(3).choice([1, 2, 3, 6, 7, 10, 14]) for _ in range(20_000))
    cost, audit = conversations.search(kinds)
    assert len(audit.replace("I", "")) == len(kinds) and cost == sum({"D": 3, "R": 2, "K": 0, "I": 2}[x] for x in audit) + sum(
        k // 4 == conversations.TRUNCATED and x != "D" for k, x in zip(kinds, audit.replace("I", "")))


def test_faults_and_odd_rows(spark):
    """Made-up messages with null keys, turns, roles and texts, repeated rows and columns whose names clash."""
    rows = [(1, 5, "user", "Hi.", "x"), (1, 5, "user", "Hi.", "x"), (1, 9, "assistant", "Well", "x"), (1, None, "system", "Be kind.\n", "x"),
            (2, None, None, None, "x"), (None, 1, "user", "A?", None), (None, 2, "assistant", "B!", None)]
    rows = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, key string")
    found = {r[0]: tuple(r)[1:] for r in conversations.assess(rows).collect()}
    assert found == {1: (3, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = conversations.repair(rows, conversations.assess(rows))
    assert sorted((r.conv_id or 0, r.place, r.role, r.text) for r in repaired.collect()) == [
        (0, 0, "user", "A?"), (0, 1, "assistant", "B!"), (1, 0, "system", "Be kind.\n"), (1, 1, "user", "Hi."), (1, 2, "assistant", "Well")]
    assert repaired.schema["conv_id"].dataType == rows.schema["conv_id"].dataType
    assert conversations.assess(rows.limit(0)).count() == 0
