"""The jobs whose results are digests, against the tokenizer libraries and plain counting."""

import hashlib
import os
import struct
import zlib

import sentencepiece
import tokenizers

from creatorlens.llm import jobs


def test_piece_digests(spark, small):
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_MODEL, None))
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, small, "documents").collect()}
    found = {r.doc_id: tuple(r)[1:4] for r in jobs.piece_digests(spark, small).collect()}
    ids = {i: model.encode(t) for i, t in texts.items()}
    assert found == {i: (len(x), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest(),
                         hashlib.sha256(model.decode(x).encode()).hexdigest()) for i, x in ids.items()}


def test_token_archive(spark, small):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))
    start, want = 0, []
    for row in jobs.table(spark, small, "documents").orderBy("doc_id").collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        want.append((row.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(tuple(r)[:4] for r in jobs.token_archive(spark, small).collect()) == want


def test_near_duplicate_groups(spark, small):
    """Fingerprints as 16 hexadecimal digits, and the smallest id of each group."""
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicates(spark, small).collect()}
    marks = {i: int(mark, 16) for i, (mark, _) in found.items()}
    assert all(len(mark) == 16 and mark == mark.lower() for mark, _ in found.values())
    for i, (_, group) in found.items():
        assert group <= i and found[group][1] == group
        assert all(found[j][1] == group for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2)
