"""Encoding and decoding against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from gridcast.llm.piece_codec import DEFAULT_MODEL, RUNS, PieceCodec, decode_ids, encode_texts

#: Made-up odd texts: spaces in rows, control characters, byte pieces, strings that look like special pieces.
ODD = ["", " ", "   a  b ", "\n\n x\t", "▁▁x ▁", "<s>a</s><0x0A><unk>", "a\x00b", "漢字🙂é́ ﬁ", "aaaaaaaaaaaaa", "x" * 5000, "2024-01-01 12:30:59.999"]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def test_random_texts_match_the_library(codec):
    rng = random.Random(1)
    pieces = list(codec.scores)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(4000)]
    texts += [rng.choice(pieces) * rng.randint(2, 9) + rng.choice(pieces) for _ in range(2000)]
    texts += ["".join(rng.choice("etaoin shr\n") for _ in range(rng.randint(1, 40))) for _ in range(4000)]
    assert [codec.encode(t).tolist() for t in texts + ODD] == codec.model.encode(texts + ODD)


def test_coarser_cuts_give_the_same_ids(codec, monkeypatch):
    assert codec.cut.__self__ is RUNS[0]
    for run in RUNS:
        monkeypatch.setattr(codec, "cut", run.findall)
        codec.runs.clear()
        assert [codec.encode(t).tolist() for t in ODD] == codec.model.encode(ODD)


def test_the_border_of_two_tokens(codec):
    the, he = codec.model.piece_to_id("▁the"), codec.model.piece_to_id("he")
    assert codec.stay_apart(the, codec.model.piece_to_id("▁a"))
    assert not codec.stay_apart(codec.model.piece_to_id("▁t"), he)  # these two merge
    assert codec.stay_apart(-1, the)


def test_documents_round_trip(spark, make_docs, odd_rows):
    rows = [*odd_rows, *[(100 + i, t, None, None) for i, t in enumerate(ODD)]]
    found = decode_ids(encode_texts(make_docs(rows))).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    expected = [(i, ids, library.decode(ids) if ids else "") for i, text, *_ in rows for ids in [library.encode(text or "")]]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_empty_table(spark, make_docs):
    assert decode_ids(encode_texts(make_docs([]))).count() == 0
