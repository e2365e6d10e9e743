import numpy as np
import xxhash

from creatorlens.llm import simhash
from creatorlens.llm.components import connected_components
from tests.llm.conftest import rows_of


def slow_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [words[i:i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(marks, radius):
    """Smallest key reachable, by comparing everything with everything."""
    root = {k: k for k, _ in marks}
    changed = True
    while changed:
        changed = False
        for a, x in marks:
            for b, y in marks:
                if (x ^ y).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_matches_its_definition():
    for text in (None, "", " ", "a", "a b", "A b  c\nd", "the cat sat on the mat " * 30, "É è\xa0x y"):
        assert simhash.fingerprint(text, 3) % 2**64 == slow_fingerprint(text, 3)


def test_groups_match_brute_force(docs):
    found = rows_of(simhash.group(docs, 3, 2), "doc_id")
    root = slow_groups([(k, m % 2**64) for k, m, _ in found], 2)
    assert [(k, c) for k, _, c in found] == sorted(root.items())
    assert root[2] == 1 and root[5] == root[6] == 4


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    """Chains of near fingerprints and a dense cluster, with tiles so small that cells are split."""
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(5)
    marks = rng.integers(0, 2**63, 150).tolist()
    for start in marks[:4]:
        for _ in range(12):
            start ^= 1 << int(rng.integers(0, 63))
            marks.append(start)
    marks += [marks[0] ^ (1 << a) ^ (1 << b) for a in range(8) for b in range(a)] + [-1, 0, -(2**63)]
    marks = sorted(set(marks))
    table = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    for radius in (0, 2, 3):
        found = dict(rows_of(connected_components(simhash.near_links(table, radius)), "node"))
        want = slow_groups([(m, m % 2**64) for m in marks], radius)
        assert {m: found.get(m, m) for m in marks} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id + 1 a", "id b").unionAll(spark.sql("select 900L a, 901L b"))
    found = dict(rows_of(connected_components(links), "node"))
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}


def test_keep_one_keeps_a_row_of_each_group(docs):
    twice = docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 7").selectExpr(
        "cast(null as bigint) doc_id", "text", "lang", "source", "n_chars", "key"))
    kept = simhash.keep_one(twice, 3, 2)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [1, 3, 4, 7, 8, 9, 10]


def test_keep_one_tells_rows_apart_without_usable_keys(spark):
    rows = [(None, "a b c d e f"), (None, "A b c d e f"), (None, "one more text here"), (5, "first of two texts"), (5, "the other one of them"),
            (5, "the other one of them")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2)
    assert sorted(r.text.lower() for r in kept.collect()) == sorted({t.lower() for _, t in rows})


def test_empty_table(docs):
    assert simhash.group(docs.limit(0), 3, 2).count() == 0
