import corpus_pipeline
from creatorlens.llm import jobs, pieces
from creatorlens.llm.staging import staged


def test_stages_follow_each_other(spark, small):
    """Each stage works on what the one before kept, and the last one encodes the texts."""
    docs, kept = jobs.table(spark, small, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small)
        assert found.columns == docs.columns, name
        # Stored between the stages, as a run does.
        docs = staged(found, name)
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
    assert kept["near_duplicates"] < kept["quality_rules"] and kept["secret_scan"] == kept["near_duplicates"] >= kept["source_mix"]
    result = corpus_pipeline.run(spark, small)
    assert sorted(r.doc_id for r in result.collect()) == sorted(r.doc_id for r in docs.collect())
    model = jobs.tokenizer_file(jobs.PIECE_MODEL, None)
    decoded = {(r.doc_id, r.decoded) for r in pieces.decode(result, model).collect()}
    assert decoded == {(r.doc_id, r.decoded) for r in pieces.decode(pieces.encode(docs, model), model).collect()}
