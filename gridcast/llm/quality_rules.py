"""Quality rules whose cutoffs come with a guarantee.

Each rule measures one kind of junk in a text. Per stratum, the rules are
tightened together in one fixed order, for as long as an exact binomial test on
labelled documents shows that all of them together reject no more than a stated
share of good ones. As the order is fixed, the test is corrected for the number
of strata only. Where the labels prove nothing, a rule rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.columns import computed_once
from gridcast.session import run_name
from gridcast.sources.store import materialise

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MOST_SENT = 10_000
#: Cutoffs tried for every rule, loosest last. A text fails above the cutoff.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.05, 0.1, 0.2],
    "capital_share": [0.2, 0.3, 0.5, 0.7],
    "repeat_share": [0.05, 0.1, 0.2, 0.3],
    "line_share": [0.1, 0.2, 0.3, 0.5],
}
#: The order in which rules are tightened: the loosest cutoff of each, then the next.
STEPS = [(rule, cutoffs[-i]) for i in range(1, max(map(len, CUTOFFS.values())) + 1) for rule, cutoffs in CUTOFFS.items() if i <= len(cutoffs)]


def _repeat_words(words: Column) -> Column:
    """Words inside a window of three words that occurs twice or more."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = computed_once(ordered, lambda s: F.filter(s, lambda x, j: (F.get(s, j + 1)["h"] == x["h"]) | (F.get(s, j - 1)["h"] == x["h"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        # A window adds three words, less those that the window before it has.
        total = F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
                            lambda a: a["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(computed_once(windows, covered))


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; NULL counts as an empty text.

    n_words (runs without ASCII white space), word_chars (their code points),
    n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words, n_lines (lines with a word) and n_capitals.
    """
    def counts(t: Column) -> Column:
        # The aliases are read by name later on.
        of_words = computed_once(F.array_remove(F.split(t, SPACE), ""), lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeat_words(w).alias("n_repeat_words")))
        of_lines = computed_once(F.filter(F.split(t, "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\x0c\r", "")) > 0), lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
        return F.struct(of_words.alias("words"), of_lines.alias("lines"),
                        F.regexp_count(t, F.lit(SYMBOL)).alias("n_symbols"), F.regexp_count(t, F.lit(r"\p{Lu}")).alias("n_capitals"))

    return computed_once(F.coalesce(text, F.lit("")), counts)


def measure(docs: DataFrame, stratum: str = "lang", row: Column | None = None) -> DataFrame:
    """One row per document: doc_id, stratum, the counts, the rules' values and
    ``base_failed``: under 50 words, or more than half of them repeated."""
    counted = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                          *([] if row is None else [row.alias("row")]), text_statistics(F.col("text")).alias("s"))
    long = {"n_words": "s.words.n_words", "word_chars": "s.words.word_chars", "n_symbols": "s.n_symbols",
            "n_dup_lines": "s.lines.n_dup_lines", "n_repeat_words": "s.words.n_repeat_words"}
    named = counted.select(*[c for c in counted.columns if c != "s"], *[F.col(v).cast("long").alias(k) for k, v in long.items()],
                           F.col("s.lines.n_lines").alias("n_lines"), F.col("s.n_capitals").alias("n_capitals"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return named.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"), "line_share": share("n_dup_lines", "n_lines"),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    }).drop("n_lines", "n_capitals")


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, started at n + 10 for accuracy."""
    x = n + F.lit(11.0)
    y = 1 / (x * x)
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + (1 / 12 - y * (1 / 360 - y * (1 / 1260 - y / 1680))) / x
    for i in range(1, 11):
        series = series - F.log(n + F.lit(float(i)))
    return series


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The chance of ``k`` or fewer successes in ``n`` tries of chance ``p``.

    It is below d exactly if the one-sided Clopper-Pearson upper bound at
    confidence 1 - d is below ``p``. Terms over 40 deviations under ``k`` are
    left out; together they are below 1e-300.
    """
    first = F.greatest(F.lit(0), F.floor(k - 40 * F.sqrt(n * p + 1) - 40)).cast("long")
    term = lambda j: F.exp(_log_factorial(n) - _log_factorial(j) - _log_factorial(n - j) + j * F.log(F.lit(p)) + (n - j) * F.log(F.lit(1 - p)))
    total = F.aggregate(F.sequence(first, k.cast("long")), F.lit(0.0), lambda a, j: a + term(j))
    return F.when(k >= n, 1.0).otherwise(F.least(total, F.lit(1.0)))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """The cutoff of every rule that has one, per stratum: stratum, rule, cutoff.

    With chance 1 - ``error``, in no stratum do all rules together reject more
    than ``false_rejection`` of the good documents. A stratum needs
    log(error / strata) / log(1 - false_rejection) good labels for any cutoff:
    149 if no other has so many, 217 if four have. Among the allowed cutoffs that
    reject more bad than good documents, the one that rejects most bad ones
    wins. Labels other than 0 and 1 and ids without a document are ignored; an
    id labelled twice counts once, as bad if any label says so.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Documents that the base rules reject anyway prove nothing about the cutoffs.
    known = measured.where(~F.col("base_failed")).select("doc_id", "stratum", *CUTOFFS).join(marked, "doc_id")
    # Documents over the same cutoffs count together: at most 750 kinds a stratum.
    kinds = (known.groupBy("stratum", F.array(*[F.col(rule) > c for rule, c in STEPS]).alias("over"))
             .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    # Steps that reject no further bad document are left out. The good documents
    # have no say in that, so the test on them stays exact.
    first = F.array_position("over", True).cast("int")
    kinds = kinds.withColumn("used", F.collect_set(F.when((F.col("bad") > 0) & (first > 0), first)).over(Window.partitionBy("stratum")))
    kinds = kinds.withColumn("falls", F.array_min(F.filter("used", lambda i: F.element_at("over", i))))
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(rule).alias("rule"), F.lit(c).alias("cutoff")) for i, (rule, c) in enumerate(STEPS, 1)]))
    count = lambda what, when: F.sum(F.when(when, F.col(what)).otherwise(0))
    over = F.element_at("over", F.col("step"))
    counts = (kinds.select("*", steps.alias("s")).select("*", "s.*").groupBy("stratum", "step", "rule", "cutoff")
              .agg(F.sum("good").alias("good"), count("good", F.col("falls") <= F.col("step")).alias("good_lost"),
                   count("good", over).alias("good_hit"), count("bad", over).alias("bad_hit"),
                   F.max(F.array_contains("used", F.col("step"))).alias("used")))
    # Every stratum has one row a step. Those with too few good labels to prove
    # anything even alone are not tested, so they don't count.
    able = F.pow(F.lit(1 - false_rejection), F.col("good")) <= error
    strata = F.greatest(F.sum(able.cast("int")).over(Window.partitionBy("step")), F.lit(1))
    # Later steps lose no fewer good documents, so none passes after one that failed.
    proven = binomial_tail(F.col("good"), F.col("good_lost"), false_rejection) <= F.lit(error) / F.col("strata")
    return (counts.withColumn("strata", strata).where("used and bad_hit > good_hit").where(proven)
            .groupBy("stratum", "rule").agg(F.max(F.struct("bad_hit", "cutoff"))["cutoff"].alias("cutoff")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false if the base rules or any cutoff reject the document.

    Few strata are sent to the documents, which then need not move; more than
    ``MOST_SENT`` are joined by stratum.
    """
    wide = cutoffs.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_most") for rule in CUTOFFS])
    wide = F.broadcast(wide) if cutoffs.count() <= MOST_SENT else wide
    over = F.lit(False)
    for rule in CUTOFFS:
        over = over | F.coalesce(F.col(rule) > F.col(f"{rule}_most"), F.lit(False))
    return measured.join(wide, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~over)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        keep_rows: bool = False) -> DataFrame:
    """Measure all documents, choose cutoffs on the labelled ones, judge all.

    Returns doc_id, the counts, base_failed and kept, and with ``keep_rows``
    the whole input row as ``row``. A NULL text has no words and fails the base
    rules; documents without a stratum form one of their own; repeated rows are
    judged alike; without labels only the base rules reject.
    """
    measured = materialise(spark, measure(docs, stratum, F.struct("*") if keep_rows else None), run_name("quality-rules"), "measured")
    cutoffs = materialise(spark, choose_cutoffs(measured, labels), run_name("quality-rules"), "cutoffs")
    return judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *(["row"] if keep_rows else []))
