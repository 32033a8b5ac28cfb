"""SentencePiece ids of whole texts and back, in time linear in a text's length.

Merging characters pair by pair gives every prefix of a text one last token that
no later character changes. An automaton finds the pieces that end at each
character. The last token is the one among them that stays apart from the last
token of the prefix before it. The ids are read off this table backwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import slices

SPACE = "▁"  # how models write a space
NUMBERS = r"\d_¹²³"
LETTERS, OTHERS = rf"[^\W{NUMBERS}]", rf"(?:[{NUMBERS}]|[^\w{SPACE}\n])"
#: Ways to cut a text into runs, finest first. A model uses the first that cuts none of its pieces.
RUNS = [re.compile(p) for p in (rf"{SPACE}+(?:{LETTERS}+|{OTHERS}*)|{LETTERS}+|{OTHERS}+|\n", rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", r"(?s:.+)")]
#: Rows of each table that a worker remembers runs or token pairs in, and the longest such run in characters.
CACHE_ROWS, CACHE_CHARS = 250_000, 40
NEVER = float("-inf")
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass
class Growth:
    """How a piece comes about: the score of each merge, and the first and last
    part before it. The last entries describe the whole piece."""

    scores: list[float]
    heads: list[str]
    tails: list[str]


class PieceCodec:
    """Encodes with a SentencePiece model of merge type (BPE) that has byte
    pieces for unknown characters and no user-defined pieces."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes)):
            raise ValueError(f"{path} has no byte pieces")
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = dict(zip(plain, model.id_to_piece(plain), strict=True))
        self.scores = dict(zip(self.pieces.values(), model.get_score(plain), strict=True))
        self.cut = next(run for run in RUNS if all(map(run.fullmatch, self.scores))).findall
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.growths: dict[int, Growth | None] = {}
        self.apart: dict[int, bool] = {}
        self.runs: dict[str, bytes] = {}
        self.older_runs: dict[str, bytes] = {}

    def _grow(self, piece: str) -> Growth | None:
        """The merges that make ``piece`` from its characters; None if they end elsewhere."""
        parts, out = list(piece), Growth([], [], [])
        while True:
            score, at = max(((self.scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(pairwise(parts))), default=(NEVER, 0))
            out.scores.append(score)
            out.heads.append(parts[0])
            out.tails.append(parts[-1])
            if score == NEVER:
                return out if len(parts) == 1 else None
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]

    def _growth(self, token: int) -> Growth | None:
        if token not in self.growths:
            self.growths[token] = self._grow(self.pieces[token])
        return self.growths[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens.
        ``left`` is -1 at the start and after an unknown character."""
        after = self._growth(right)
        if after is None or left < 0:
            return after is not None
        before = self._growth(left)
        i = j = 0
        while True:
            # The best merge comes first, of equal ones that further left.
            across = self.scores.get(before.tails[i] + after.heads[j], NEVER)
            if across != NEVER and across > before.scores[i] and across >= after.scores[j]:
                return False
            if before.scores[i] == after.scores[j] == NEVER:
                return True
            if before.scores[i] >= after.scores[j]:
                i += 1
            else:
                j += 1

    def encode_run(self, text: str) -> list[int]:
        """Ids of normalised text, by the last token of each of its prefixes."""
        last, apart, n = [-1] * (len(text) + 1), self.apart, len(self.model)
        for end, (token, length) in self.automaton.iter(text):
            if last[end + 1] < 0:
                left = last[end + 1 - length]
                fits = apart.get(left * n + token)
                if fits is None:
                    if len(apart) > CACHE_ROWS:
                        apart.clear()
                    fits = apart[left * n + token] = self.stay_apart(left, token)
                if fits:
                    last[end + 1] = token
        ids, end = [], len(text)
        while end:
            token = last[end]
            if token < 0:  # an unknown character, written as its bytes
                ids.extend(self.bytes[b] for b in reversed(text[end - 1].encode()))
                end -= 1
            else:
                ids.append(token)
                end -= len(self.pieces[token])
        return ids[::-1]

    def _run(self, text: str) -> bytes:
        """Ids of a run as bytes, from the tables where they have it."""
        found = self.older_runs.get(text) or np.array(self.encode_run(text), np.int32).tobytes()
        if len(text) <= CACHE_CHARS:
            if len(self.runs) > CACHE_ROWS:  # runs that come up again move to the new table
                self.older_runs, self.runs = self.runs, {}
            self.runs[text] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin or end ids."""
        known = self.runs.get
        return np.frombuffer(b"".join([known(run) or self._run(run) for run in self.cut(self.model.normalize(text))]), np.int32)


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def _encode(model: str | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(_path(model))
    for part in slices(batches):
        each = [codec.encode(text.as_py() or "") for text in part.column("text")]
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, each)]), pa.int32()), pa.array(np.concatenate(each)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])


def _decode(model: str | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = sentencepiece.SentencePieceProcessor(model_file=_path(model))
    for batch in batches:
        # One list at a time: as Python numbers, those of a whole batch would take hundreds of megabytes.
        texts = [codec.decode(ids.values.to_pylist()) if ids.is_valid and len(ids) else "" for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Token ids of every whole text: doc_id, ids.

    ``model`` is the path of a SentencePiece model that all executors can read;
    by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names
    there. No begin, end or other special ids are added; strings that look like
    special pieces are ordinary text. NULL and empty texts have no ids; repeated
    rows and rows without doc_id are encoded like any others; an empty table
    gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_encode, model), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add the ``text`` that token ids stand for: doc_id, ids, text. No ids, or
    NULL for them, give an empty text. Characters that the model's normalisation
    changed come back changed."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, model), "doc_id long, ids array<int>, text string")
