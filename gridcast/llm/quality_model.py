"""Text quality by a regularised quadratic discriminant.

Every document is reduced to a few transformed statistics. Labelled documents
give a mean and a covariance for good and for bad text; both covariances are
shrunk toward their diagonals, and the difference of the two log densities,
with the classes' shares, is the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices
from gridcast.session import run_name
from gridcast.sources.store import materialise

STATISTICS = ["words", "word_length", "symbols", "capitals", "digits", "stops", "marks", "variety", "top_word", "repeats", "line_copies", "line_words"]
#: Weight of the diagonal in each class covariance, as if this many more rows had it.
SHRINK_ROWS = 100
#: Least variance of a statistic, so that a constant one can't decide alone.
LEAST_VARIANCE = 1e-3
SYMBOLS, STOPS, MARKS = b"#*$%&|<>@^~=+_\\{}[]", b".,;:", b"!?"
RESULT = pa.list_(pa.float64())


def _of(values: np.ndarray, characters: bytes) -> int:
    return int(values[np.frombuffer(characters, np.uint8)].sum())


def statistics(text: bytes | None) -> list[float]:
    """The transformed statistics of a whole text, in the order of STATISTICS."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = max(len(words), 1), max(sum(map(len, words)), 1)
    counts = Counter(words)
    triples = max(len(words) - 2, 1)
    root = lambda part, whole: (part / whole) ** 0.5
    return [
        np.log1p(len(words)), np.log(size / n + 0.5),
        root(_of(seen, SYMBOLS), size), root(int(seen[65:91].sum()), size), root(int(seen[48:58].sum()), size),
        root(_of(seen, STOPS), size), root(_of(seen, MARKS), size),
        np.log1p(len(counts)) / np.log1p(n), root(max(counts.values(), default=0), n),
        root(triples - len(set(zip(words, words[1:], words[2:]))) if len(words) > 2 else 0, triples),
        root(len(lines) - len(set(lines)), max(len(lines), 1)), np.log1p(n / max(len(lines), 1)),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and x, the transformed statistics."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = pa.array([statistics(t.as_py()) for t in part.column("text")], RESULT)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors of the class covariances, and the
    constant part of each class's log density, for classes 0 and 1."""

    means: list[np.ndarray]
    whiten: list[np.ndarray]
    constant: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1 for every row of ``x``."""
        logs = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constant, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(known: DataFrame) -> Discriminant | None:
    """Fit on x and label (0 or 1); None unless both classes have rows.

    Spark adds up counts, sums and products over all rows; the driver gets one
    number per class and pair of statistics.
    """
    d = len(STATISTICS)

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, d + 1, d + 1))
        for f in frames:
            for label in (0, 1):
                if len(rows := f.loc[f["label"] == label, "x"]):
                    x = np.column_stack([np.ones(len(rows)), np.stack(rows.to_list())])
                    total[label] += x.T @ x
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    summed = known.mapInPandas(moments, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(2 * (d + 1) ** 2)
    total[summed["at"]] = summed["value"]
    total = total.reshape(2, d + 1, d + 1)
    counts = total[:, 0, 0]
    if not counts.all():
        return None
    means, whiten, constant = [], [], []
    for t, n in zip(total, counts, strict=True):
        mean = t[0, 1:] / n
        spread = t[1:, 1:] / n - np.outer(mean, mean)
        own = np.diag(np.maximum(np.diag(spread), LEAST_VARIANCE))
        kept = n / (n + SHRINK_ROWS)
        factor = np.linalg.cholesky(kept * spread + (1 - kept) * own + LEAST_VARIANCE * np.eye(d))
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        constant.append(float(np.log(n / counts.sum()) - np.log(np.diag(factor)).sum()))
    return Discriminant(means, whiten, constant)


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score all documents: doc_id, held_out and score, the chance of quality 1.

    Learns from labelled documents for which ``held_out``, a condition on
    doc_id, is false. Labels other than 0 and 1 are ignored. NULL texts count as
    empty; repeated rows score alike; if one class has no labels, every score
    is 0.5. An empty table gives an empty result.
    """
    measured = materialise(spark, document_statistics(docs), run_name("quality-model"), "statistics")
    marked = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").alias("label")).distinct()
    model = fit_discriminant(measured.where(~held_out).join(marked, "doc_id").select("x", "label"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            score = model.score(np.stack(f["x"].to_list())) if model and len(f) else 0.5
            yield f[["doc_id", "held_out"]].assign(score=score)

    return measured.withColumn("held_out", F.coalesce(held_out, F.lit(False))).mapInPandas(run, "doc_id long, held_out boolean, score double")
