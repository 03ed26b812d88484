"""Packing and the token store against the tokenizer library; all texts are made up."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from caremart.llm.packing import choose_cuts, pack_documents
from caremart.llm.token_store import compress, expand, read_span, read_token_store, write_token_store
from caremart.llm.tokens import LOWERED_PIECES, SPACED_PIECES, PieceEncoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [None, "", "a  b", "x\n \nb", " a", "a ", "a\n ", "DON'T I'll we'Re", "é ́", "a\x1c b \x85 c", "ΑΣ İs ΑΣ b",
         "<|endoftext|> a", "one <|endoftext|> two", "日本 語。",
         "One. Two three! Four?\n" * 400, "word " * 3000, "same text.", "same text."]
DOCS = [(i, text, "other") for i, text in enumerate(TEXTS)]
SCHEMA = "doc_id bigint, text string, ids string"  # the last column clashes with one of the results


@pytest.mark.parametrize("name, pieces", [("byte_bpe_50k.json", SPACED_PIECES), ("word_bpe_49k.json", LOWERED_PIECES)])
def test_pieces_encode_as_whole_texts(name, pieces):
    encoder, library = PieceEncoder(f"{FOLDER}/{name}", pieces), Tokenizer.from_file(f"{FOLDER}/{name}")
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_each_word_is_encoded_once_whatever_its_case_and_line():
    encoder, asked = PieceEncoder(f"{FOLDER}/word_bpe_49k.json", LOWERED_PIECES), []
    tokenize = encoder._tokenize
    encoder._tokenize = lambda word: asked.append(word) or tokenize(word)
    assert encoder.encode("Word\nother WORD\tword\n\nOther") == encoder.encode("word other word word other")
    assert sorted(asked) == ["other", "word"]


@pytest.mark.parametrize("name, pieces", [("byte_bpe_50k.json", SPACED_PIECES), ("word_bpe_49k.json", LOWERED_PIECES)])
def test_a_long_text_of_many_words_fills_no_more_memory_than_allowed(name, pieces):
    encoder, library = PieceEncoder(f"{FOLDER}/{name}", pieces, 40), Tokenizer.from_file(f"{FOLDER}/{name}")
    text = " ".join(f"é{chr(97 + k % 26)}{chr(97 + k // 26)}, x{k}." for k in range(600))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder._words) <= 40 and len(encoder._pieces) <= 10


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(3)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(random.integers(1, 5, 12))]).tolist()
        costs = random.integers(0, 6, len(places)).tolist()
        size, best = 9, {0: 0}
        for k, at in enumerate(places[1:], 1):
            best[at] = min(best[p] + size - (at - p) + costs[k] for p in places[:k] if at - p <= size)
        cuts = choose_cuts(places, costs, size)
        edges = [0, *cuts]
        paid = sum(size - (b - a) + costs[places.index(b)] for a, b in zip(edges, cuts))
        assert max(np.diff(edges), default=0) <= size and paid == best[edges[-1]]
        assert best[edges[-1]] == min(best[p] for p in places if p > places[-1] - size)


def test_packing_holds_each_token_once(spark):
    path = f"{FOLDER}/byte_bpe_50k.json"
    rows = pack_documents(spark.createDataFrame(DOCS, SCHEMA).coalesce(1), path, size=64).collect()
    encoder = PieceEncoder(path, SPACED_PIECES)
    for doc_id, text, _ in DOCS:
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        assert b"".join(p[2] for p in pieces) == encoder.encode(text) + bytes(4)
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    padding = sum(64 - n for n in sequences.values() if n & n - 1)
    assert max(sequences.values()) <= 64 and padding < 0.1 * sum(sequences.values())
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_grammar_round_trip():
    random = np.random.default_rng(5)
    ids = np.concatenate([np.tile([7, 7, 7, 3, 9], 400), random.integers(0, 20, 3000), np.full(999, 7)]).astype("<u4")
    last = np.zeros(len(ids), dtype=bool)
    last[[0, 10, 2000, len(ids) - 1]] = True
    grammar, symbols, ends = compress(ids, last, 20)
    assert len(symbols) < 0.6 * len(ids) and ends.sum() == 4
    assert expand(grammar, symbols).tolist() == ids.tolist()
    assert read_span(grammar, symbols, 1234, 2345).tolist() == ids[1234:2345].tolist()


def test_long_repeated_passages_become_single_symbols():
    ids = np.tile(np.arange(64), 32).astype("<u4")
    grammar, symbols, _ = compress(ids, np.arange(len(ids)) == len(ids) - 1, 64)
    assert len(symbols) <= 32 and expand(grammar, symbols).tolist() == ids.tolist()


def test_token_store_round_trip(spark, scratch):
    path = f"{FOLDER}/word_bpe_49k.json"
    write_token_store(spark.createDataFrame(DOCS, SCHEMA).repartition(3), f"{scratch}/store", path)
    encoder, at = PieceEncoder(path, LOWERED_PIECES), 0
    for row, (doc_id, text, _) in zip(read_token_store(spark, f"{scratch}/store").orderBy("doc_id").collect(), DOCS, strict=True):
        ids = encoder.encode(text) + b"\2\0\0\0"
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, at, len(ids) // 4, ids)
        at += row.n_tokens
    write_token_store(spark.createDataFrame([], SCHEMA), f"{scratch}/none", path)
    assert read_token_store(spark, f"{scratch}/none").count() == 0
