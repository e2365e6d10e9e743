"""SentencePiece BPE encoding and decoding in numpy merge rounds.

The distinct words of a run of texts are one flat array of symbols.  Each round
finds the best-ranked adjacent pair of every word at once (a segmented minimum),
merges its leftmost occurrence in all words together, and drops the words that
have no pair left.  Ids and decoded texts equal those of the sentencepiece
library for BPE models with byte fallback and identity normalisation.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from creatorlens.llm.staging import chunks
from creatorlens.llm.word_ids import WordIds, gather

SPACE = "▁"
# A word is a run of spaces and what follows: no piece has a space after another character.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_PAIR = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary as arrays; a character without a piece is symbol ``size + code point``."""

    size: int
    char_codes: np.ndarray  # code points that are pieces, ascending
    char_ids: np.ndarray
    pair_keys: np.ndarray  # left symbol * span + right symbol, ascending
    pair_ranks: np.ndarray  # 0 merges first
    pair_ids: np.ndarray
    repeatable: np.ndarray  # by id: all pairs made with it merge after it
    byte_ids: np.ndarray
    piece_bytes: np.ndarray  # texts of all pieces, one after the other
    piece_starts: np.ndarray
    spaced: np.ndarray  # by id: 1 if its text starts with a space

    @property
    def span(self) -> int:
        return self.size + 0x110000


def load_model(path: str) -> PieceModel:
    """Read a model file; raises ValueError for models that are not BPE with byte fallback."""
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    size = sp.get_piece_size()
    ids = range(size)
    byte_ids = [i for i in ids if sp.is_byte(i)]
    if len(byte_ids) != 256 or sp.encode("a  b") == sp.encode("a b"):
        raise ValueError("only models with byte fallback that keep spaces are supported")
    special = {i for i in ids if sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
    texts = {sp.id_to_piece(i): i for i in ids if i not in special}
    scores = np.array([sp.get_score(i) for i in ids])
    ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
    span = size + 0x110000

    def symbol(text: str) -> int | None:
        return texts.get(text, size + ord(text) if len(text) == 1 else None)

    pairs = {}
    for text, i in texts.items():
        for k in range(1, len(text)):
            left, right = symbol(text[:k]), symbol(text[k:])
            if left is not None and right is not None:
                pairs[left * span + right] = i
    keys = np.array(sorted(pairs), np.int64)
    made = np.array([pairs[k] for k in keys.tolist()], np.int32)
    first_use = np.full(span, NO_PAIR, np.int64)
    np.minimum.at(first_use, keys // span, ranks[made])
    np.minimum.at(first_use, keys % span, ranks[made])
    chars = sorted((ord(t), i) for t, i in texts.items() if len(t) == 1)
    shown = [bytes([byte_ids.index(i)]) if sp.is_byte(i) else b"" if sp.is_control(i)
             else " ⁇ ".encode() if sp.is_unknown(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
    return PieceModel(
        size, np.array([c for c, _ in chars]), np.array([i for _, i in chars]), keys, ranks[made], made,
        first_use[:size] > ranks, np.array(byte_ids), np.frombuffer(b"".join(shown), np.uint8),
        np.cumsum([0, *map(len, shown)]), np.array([sp.id_to_piece(i).startswith(SPACE) for i in ids], np.int64))


def _pair_lookup(model: PieceModel, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged id of each pair; NO_PAIR where the pair makes no piece."""
    keys = left.astype(np.int64) * model.span + right
    at = np.minimum(np.searchsorted(model.pair_keys, keys), len(model.pair_keys) - 1)
    known = model.pair_keys[at] == keys
    return np.where(known, model.pair_ranks[at], NO_PAIR), model.pair_ids[at]


def encode_words(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and the number of ids of each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    at = np.minimum(np.searchsorted(model.char_codes, codes), len(model.char_codes) - 1)
    symbol = np.where(model.char_codes[at] == codes, model.char_ids[at], model.size + codes)
    rank, merged = np.full(len(symbol), NO_PAIR), np.zeros(len(symbol), np.int64)
    stale = np.arange(len(symbol))
    done_words, done_symbols = [], []
    while len(symbol):
        # Pairs that changed: those of a new symbol with its neighbours.
        stale = stale[stale < len(symbol) - 1]
        stale = stale[word[stale] == word[stale + 1]]
        rank[stale], merged[stale] = _pair_lookup(model, symbol[stale], symbol[stale + 1])
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lengths = np.diff(np.r_[starts, len(symbol)])
        best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        over = best == NO_PAIR
        done_words.append(word[over])
        done_symbols.append(symbol[over])
        word, symbol, rank, merged, best = (x[~over] for x in (word, symbol, rank, merged, best))
        if not len(symbol):
            break
        hit = np.flatnonzero(rank == best)
        # The leftmost in each word; with it all others that it cannot change, but no two that overlap.
        leftmost = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
        run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hit) > 1] | leftmost, np.arange(len(hit)), 0))
        apart = (np.arange(len(hit)) - run) % 2 == 0
        hit = hit[leftmost | (apart & model.repeatable[merged[hit]])]
        symbol[hit] = merged[hit]
        rank[hit] = NO_PAIR
        kept = np.ones(len(symbol), bool)
        kept[hit + 1] = False
        place = np.cumsum(kept) - 1
        word, symbol, rank, merged = (x[kept] for x in (word, symbol, rank, merged))
        # A pair that ended in a merged symbol starts at the last symbol kept before it.
        changed = np.zeros(len(symbol), bool)
        changed[place[hit]] = changed[np.maximum(place[hit] - 1, 0)] = True
        stale = np.flatnonzero(changed)
        rank[stale] = NO_PAIR
    word, symbol = np.concatenate(done_words or [word]), np.concatenate(done_symbols or [symbol])
    order = np.argsort(word, kind="stable")
    word, symbol = word[order], symbol[order]
    odd = np.flatnonzero(symbol >= model.size)
    if len(odd):
        spelled = [model.byte_ids[list(chr(c).encode("utf-8", "replace"))] for c in (symbol[odd] - model.size).tolist()]
        width = np.ones(len(symbol), np.int64)
        width[odd] = [len(s) for s in spelled]
        word, symbol = np.repeat(word, width), np.repeat(symbol, width)
        symbol[symbol >= model.size] = np.concatenate(spelled)
    return symbol.astype(np.int32), np.bincount(word, minlength=len(words))


def word_ids(model: PieceModel) -> WordIds:
    """Remembers the ids of words; feed it with ``split_words``."""
    return WordIds(lambda words: encode_words(model, words))


def split_words(text: str) -> list[str]:
    """The parts of a text that no merge joins, behind the space that encoding puts first."""
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


def decode_ids(model: PieceModel, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
    """Texts of runs of ids; a byte that is no UTF-8 becomes U+FFFD."""
    codecs.register_error("pieces-replace-byte", _replace_byte)
    lengths = np.diff(model.piece_starts)[ids]
    flat = gather(model.piece_bytes, model.piece_starts[ids], lengths).tobytes()
    first = np.cumsum(sizes) - sizes
    ends = np.r_[0, np.cumsum(lengths)][np.r_[first, len(ids)]]
    # A first piece that starts with a space has it from encoding, not from the text.
    starts = ends[:-1].copy()
    filled = np.flatnonzero(sizes)
    starts[filled] += model.spaced[ids[first[filled]]]
    return [flat[a:b].decode("utf-8", "pieces-replace-byte") for a, b in zip(starts.tolist(), ends[1:].tolist())]


def _with_column(batch: pa.RecordBatch, name: str, parts: list[pa.Array]) -> pa.RecordBatch:
    column = pa.chunked_array(parts).combine_chunks()
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in the array column ``ids``, without begin or end ids.

    Null and empty texts have no ids.  Any other column comes back as it is; a
    column that is named like ``ids`` is replaced.  The model file is read on
    the driver only, and its tables (a few megabytes) go to the tasks.
    """
    docs = docs.drop(ids)
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            parts = []
            for a, b in chunks(texts, 1_000_000):
                found, sizes = known.texts([split_words(t) for t in texts[a:b]])
                parts.append(pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), found))
            if parts:
                yield _with_column(batch, ids, parts)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each id array in the column ``text``; null and empty arrays give an empty text."""
    docs = docs.drop(text)
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(sizes)]
            parts = []
            # A slice of texts at a time keeps the working arrays small.
            step = max(1, len(sizes) * 500_000 // max(1, len(flat)))
            for a in range(0, len(sizes), step):
                b = min(a + step, len(sizes))
                parts.append(pa.array(decode_ids(model.value, flat[ends[a]:ends[b]], sizes[a:b]), pa.string()))
            if parts:
                yield _with_column(batch, text, parts)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())]))
