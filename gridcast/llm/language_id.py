"""Language identification that asks for words first.

A word known from training scores by its log frequency in every language. A
word never seen scores by its longest known character n-grams, falling back
from four characters to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.batches import slices
from gridcast.session import run_name
from gridcast.sources.store import materialise

#: Training documents a language, chosen by hash, and entries kept of each table.
TRAIN_DOCS, MOST_WORDS, MOST_GRAMS = 20_000, 5_000, 3_000
LONGEST = 4
#: Parts into which terms of equal frequency are dealt when some must go.
TIE_CELLS = 1024
CACHE_ROWS = 200_000
#: Words that count toward the confidence; a text's words are not independent.
SURE_WORDS = 10


@dataclass
class LanguageModel:
    """Log frequencies by language for words (table 0) and n-grams (table n)."""

    languages: list[str]
    tables: list[dict[str, np.ndarray]]
    cache: dict[str, np.ndarray] = field(default_factory=dict)

    def word(self, word: str) -> np.ndarray:
        """Log frequencies of a word, or of its longest known n-grams."""
        found = self.tables[0].get(word)
        if found is None:
            found = self.cache.get(word)
        if found is None:
            found = self._grams(f" {word} ")
            if len(self.cache) > CACHE_ROWS:
                self.cache.clear()
            self.cache[word] = found
        return found

    def _grams(self, padded: str) -> np.ndarray:
        for n in range(LONGEST, 0, -1):
            table = self.tables[n]
            known = [g for i in range(len(padded) - n + 1) if (g := table.get(padded[i:i + n])) is not None]
            if known:
                return sum(known) / len(known)
        return np.zeros(len(self.languages))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence of every text; ``und`` and 0 without a letter."""
        words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+")
        flat, offsets = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = flat.dictionary_encode()
        names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        total = lambda each: np.diff(np.concatenate([[0.0], np.cumsum(each[codes])])[offsets])
        n_words = np.rint(total(np.array([bool(w) for w in names], float)))
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        scores = np.stack([self.word(w) if w else np.zeros(len(self.languages)) for w in names])
        means = np.stack([total(scores[:, i]) for i in range(len(self.languages))], axis=1) / np.maximum(n_words, 1)[:, None]
        best = means.argmax(axis=1)
        odds = np.exp((means - means.max(axis=1)[:, None]) * np.minimum(n_words, SURE_WORDS)[:, None])
        sure = np.where(n_words > 0, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[b] if n else "und" for b, n in zip(best, n_words, strict=True)], sure


def _most_frequent(counts: DataFrame, by: list[str], most: int) -> DataFrame:
    """At most ``most`` terms of every group, by frequency and then by hash.

    Terms are counted by frequency and hash cell, and only these cells are put
    in order, so no task sorts all terms of a group."""
    celled = counts.withColumn("cell", F.pmod(F.xxhash64("term"), F.lit(TIE_CELLS)))
    cells = celled.groupBy(*by, "n", "cell").agg(F.count("*").alias("terms"))
    until = F.sum("terms").over(Window.partitionBy(*by).orderBy(F.desc("n"), "cell"))
    kept = cells.withColumn("until", until).where(F.col("until") <= most)
    return celled.join(kept, [*by, "n", "cell"], "left_semi").drop("cell")


def log_frequencies(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Log frequencies by language from counts by language."""
    totals = sum(table.values()) + 0.5 * len(table)
    return {term: np.log((n + 0.5) / totals) for term, n in table.items()}


def train_language_model(spark: SparkSession, docs: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Learn from text and lang of ``docs``; rows without lang are left out.

    Of a language with more than ``train_docs`` different texts, about that many
    are used, chosen by hash; copies of a text count once. The tables sent to
    the driver are bounded per language.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], [])
    shares = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, train_docs / n))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(shares, F.col("lang")) * 1_000_000).distinct()
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
    counts = materialise(spark, words.groupBy("lang", "term").agg(F.count("*").alias("n")), run_name("language-id"), "words")
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1))),
        lambda i: F.struct(size.alias("size"), F.substring(padded, i, size).alias("term")))))
    pieces = (counts.select("lang", "n", F.explode(grams).alias("g")).where(F.length("g.term") == F.col("g.size"))
              .groupBy("lang", "g.size", "g.term").agg(F.sum("n").alias("n")))
    every = (_most_frequent(counts, ["lang"], MOST_WORDS).select("lang", F.lit(0).alias("size"), "term", "n")
             .unionByName(_most_frequent(pieces, ["lang", "size"], MOST_GRAMS)))
    rows = every.collect()
    # A language without a single word has nothing to be known by.
    languages = sorted({r["lang"] for r in rows})
    tables: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST + 1)]
    for r in rows:
        tables[r["size"]].setdefault(r["term"], np.zeros(len(languages)))[languages.index(r["lang"])] = r["n"]
    return LanguageModel(languages, [log_frequencies(t) for t in tables])


def identify_languages(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every whole text: doc_id, held_out, lang_pred, score.

    Learns from documents for which ``held_out``, a condition on doc_id, is
    false. ``und`` with score 0 stands for texts that are NULL or have no
    letter, and for all texts if nothing could be learned. Repeated rows are
    predicted alike; an empty table gives an empty result.
    """
    trained = train_language_model(spark, docs.where(~held_out))
    tables = spark.sparkContext.broadcast((trained.languages, trained.tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*tables.value)
        for part in slices(batches):
            names, sure = model.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(sure)],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return texts.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
