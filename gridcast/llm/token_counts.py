"""Token counts of whole texts without shuffling a single word.

A SentencePiece model whose pieces never hold a space inside encodes every run
of spaces with the word behind it on its own. So a text's token count is the
sum of the counts of such pre-tokens. The counts of frequent ones are sent to
all executors; others are encoded once per worker and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices

#: Documents read to find frequent pre-tokens, and how many are sent ahead.
#: Both only affect speed: every text is counted in full.
FREQUENT_FROM, FREQUENT = 2_000, 20_000
#: Pre-tokens that a worker remembers, and the longest it remembers in characters.
CACHE_ROWS, CACHE_CHARS = 200_000, 40
SPACE = "▁"  # how the model writes a space; it reads the character itself as one
RUN = re.compile(" +[^ ]*")


class PretokenCounter:
    """Counts tokens by pre-token, from the shared table, the cache or the model."""

    def __init__(self, model: str, frequent: dict[str, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        if any(SPACE in piece.lstrip(SPACE) for piece in map(self.model.id_to_piece, range(len(self.model)))):
            raise ValueError(f"{model} has pieces that reach over a space; its texts can't be counted word by word")
        self.frequent, self.cache = frequent, {}

    def _encode(self, words: list[str]) -> list[int]:
        # The model puts a space before every text, which stands for the first space of the pre-token.
        return [len(ids) if word else 1 for word, ids in zip(words, self.model.encode(words, num_threads=1), strict=True)]

    def lengths(self, words: list[str]) -> np.ndarray:
        """Token counts of pre-tokens given without their first space."""
        known = [self.frequent.get(w) or self.cache.get(w) for w in words]
        if missing := [w for w, n in zip(words, known, strict=True) if n is None]:
            found = dict(zip(missing, self._encode(missing), strict=True))
            if len(self.cache) > CACHE_ROWS:
                self.cache.clear()
            self.cache.update((w, n) for w, n in found.items() if len(w) <= CACHE_CHARS)
            known = [found[w] if n is None else n for w, n in zip(words, known, strict=True)]
        return np.array(known, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Token counts of texts that are not NULL."""
        texts = pc.replace_substring(texts, SPACE, " ")
        words = pc.split_pattern(texts, " ")
        flat, offsets = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = flat.dictionary_encode()
        each = self.lengths(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        total = np.concatenate([[0], np.cumsum(each)])
        counts = total[offsets[1:]] - total[offsets[:-1]]
        # An empty word means that spaces follow each other or end the text: count those texts run by run.
        empty = np.concatenate([[0], np.cumsum(pc.equal(flat, "").to_numpy(zero_copy_only=False))])
        for i in np.flatnonzero(empty[offsets[1:]] > empty[offsets[:-1]]):
            text = texts[i].as_py()
            counts[i] = self.lengths([run[1:] for run in RUN.findall(" " + text)]).sum() if text else 0
        return counts


def _frequent_words(docs: DataFrame, sample: int, most: int) -> list[str]:
    share = min(1.0, sample / max(docs.count(), 1))
    chosen = docs.where("text is not null").select("text").sample(share, seed=0)
    words = chosen.select(F.explode(F.split("text", " ")).alias("w"))
    top = words.where(F.length("w").between(1, CACHE_CHARS)).groupBy("w").count().orderBy(F.desc("count"), "w").limit(most)
    return [r["w"] for r in top.select("w").collect()]


def count_tokens(spark: SparkSession, docs: DataFrame, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every whole text: doc_id, n_bytes, n_tokens.

    ``model`` is the path of a SentencePiece model that all executors can read;
    by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names
    there. No begin, end or other special tokens are added. NULL and empty
    texts have none; repeated rows are counted alike; an empty table gives an
    empty result.
    """
    def path() -> str:
        return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    frequent = _frequent_words(docs, FREQUENT_FROM, FREQUENT)
    lengths = PretokenCounter(path(), {}).lengths(frequent).tolist() if frequent else []
    table = spark.sparkContext.broadcast(dict(zip(frequent, lengths, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PretokenCounter(path(), table.value)
        for part in slices(batches):
            texts = pc.fill_null(part.column("text"), "")
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()),
                                              pa.array(counter.count(texts))], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
