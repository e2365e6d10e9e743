import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from creatorlens.llm import jobs, pieces, rans, token_files

ODD = ["", "a", " ", "   ", " " * 15, " " * 33 + "b", "\n\n", "aaaaaaaaaaaaaaa", "é🤖", "\x00", "x\x00y\x1cz", "▁▁a", "日本語テスト" * 50,
       "x" * 3000, "ab" * 1000, "<s></s><unk> <0x41>", "b  a   b    c", "The the, THE. don't 12,5", "<|endoftext|> A<|startoftext|>b",
       "ΑΣ ΑΣ.", "a\x85b　c", "é ́x"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice("ab cdt heins  \n.,é🤖▁日12'TX") for _ in range(rng.randint(0, 60))) for _ in range(2000)]


def split(ids, sizes):
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


def test_piece_ids_and_texts_equal_the_library(texts):
    path = jobs.tokenizer_file(jobs.PIECE_MODEL, None)
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_model(path)
    ids, sizes = pieces.word_ids(model).texts([pieces.split_words(t) for t in texts])
    want = library.encode(texts, num_threads=1)
    assert split(ids, sizes) == want
    assert pieces.decode_ids(model, ids, sizes) == library.decode(want)
    rng = random.Random(2)
    noise = [[rng.choice((rng.randrange(3, 259), rng.randrange(259, 32000))) for _ in range(rng.randint(1, 20))] for _ in range(500)]
    assert pieces.decode_ids(model, np.concatenate(noise), np.array([len(x) for x in noise])) == library.decode(noise)


def test_pieces_in_spark(docs):
    path = jobs.tokenizer_file(jobs.PIECE_MODEL, None)
    rows = pieces.decode(pieces.encode(docs, path), path).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert len(rows) == docs.count()
    for r in rows:
        assert r.piece_ids == library.encode(r.text or "") and r.decoded == (r.text or "") and r.key == "k"
    assert pieces.encode(docs.limit(0), path).count() == 0


def test_word_ids_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        known = token_files.word_ids(token_files.load_tokenizer(file.read()), None)
    known.most = 500
    library = Tokenizer.from_file(path)
    for start in range(0, len(texts), 300):
        some = texts[start:start + 300]
        ids, sizes = known.texts([token_files.split_words(t) for t in some])
        assert split(ids, sizes) == [library.encode(t, add_special_tokens=False).ids for t in some]


@pytest.mark.parametrize("n", [0, 1, 31, 64, 1000, 70_001])
def test_coding_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 5000
    table = rans.frequency_table(*np.unique(np.r_[ids, 7], return_counts=True))
    assert table.frequency.sum() == 1 << rans.SCALE
    block = rans.encode_block(table, ids)
    assert (rans.decode_block(table, table.slots, block) == ids).all()
    if n > 31:
        damaged = bytearray(block)
        damaged[-3] ^= 4
        with pytest.raises(ValueError):
            rans.decode_block(table, table.slots, bytes(damaged))


def test_token_folder_round_trip(docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    folder = str(tmp_path / "tokens")
    token_files.write(token_files.tokenize(docs, path, end_id=1), folder)
    back = token_files.read(docs.sparkSession, folder)
    start = 0
    for row, doc in zip(back.orderBy("start", "doc_id").collect(), docs.orderBy("doc_id").collect()):
        want = library.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc.doc_id, start, want)
        start += len(want)


def test_empty_token_folder(docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)
    token_files.write(token_files.tokenize(docs.limit(0), path), str(tmp_path / "none"))
    assert token_files.read(docs.sparkSession, str(tmp_path / "none")).count() == 0
