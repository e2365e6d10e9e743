import pytest

from creatorlens.llm import jobs, mixing


def slow_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cut at the limits, share the excess again, until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = dict.fromkeys(names, 0.0), set(names)
    left = float(sum(sizes.values()))
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in list(free):
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                free.discard(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 5, "é": 70, None: 12, "": 3}, {"a": 0, "b": 0}, {"x": 9}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "mix_source string, size long")
    found = {r.mix_source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(slow_targets(sizes))


def test_word_count(spark):
    texts = [None, "", " \t\r\n", "a", " a\x0bb c ", "x\xa0y 　", "d\x00e f"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in table.select(mixing.word_count(table.text)).collect()]
    assert found == [len((t or "").encode().split()) for t in texts]


def test_sources_come_near_their_targets(spark, small):
    first = {tuple(r) for r in jobs.source_mix(spark, small).collect()}
    assert first == {tuple(r) for r in jobs.source_mix(spark, small).collect()}
    docs = {r.doc_id: r for r in jobs.table(spark, small, "documents").collect()}
    assert len(first) == len(docs)
    by_source = {}
    for doc_id, size, source_size, target, taken in first:
        assert size == len((docs[doc_id].text or "").encode().split())
        assert taken in (0, size, 2 * size, 3 * size)
        by_source.setdefault(docs[doc_id].source, []).append((size, source_size, target, taken))
    want = slow_targets({s: sum(r[0] for r in rows) for s, rows in by_source.items()})
    for source, rows in by_source.items():
        assert rows[0][1] == sum(r[0] for r in rows)
        assert rows[0][2] == pytest.approx(want[source])
        assert abs(sum(r[3] for r in rows) - want[source]) <= max(r[0] for r in rows)


def test_odd_rows(docs):
    again = docs.unionByName(docs.where("doc_id = 3"))
    mixed = mixing.mix(again).collect()
    assert len(mixed) == 11 and all(0 <= r.mix_copies <= 3 for r in mixed)
    assert len({r.mix_copies for r in mixed if r.doc_id == 3}) == 1
    taken = mixing.take(again)
    assert taken.columns == docs.columns and taken.count() == sum(r.mix_copies for r in mixed)
    assert mixing.mix(docs.limit(0)).count() == 0
