"""Market jobs: parse the commodity and exchange-rate feeds, put them on a
daily calendar, and study their relation to each grid's daily price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.scalar import invert_rate, parse_quote
from gridcast.operators import align, correlate
from gridcast.plans.daily import targets_of
from gridcast.session import run_name
from gridcast.sources.store import materialise
from gridcast.sources.tables import read_table

# The six base instruments of the market table, in column order.
INSTRUMENTS = ["brent", "du", "wti", "lng", "gold", "usd"]
# Feeds that list one instrument per file, newest first.
SINGLE_FEEDS = ["brent", "du", "wti", "lng"]
PRICE_TARGETS = ["smp_mean", "smp_min", "smp_max"]
MARKET_COLUMNS = [*INSTRUMENTS, *PRICE_TARGETS, "supply"]


def _quotes_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_quotes")


def parsed_quotes(raw: DataFrame) -> DataFrame:
    """One numeric value per (instrument, quote_date).

    Undated header and footer lines are dropped. Where several lines carry
    the same instrument and date, the lowest (source, line_no) counts.
    ``seq`` numbers each instrument's dates from 0 in ascending order, so
    the order the feed is stored in does not matter.
    """
    dated = raw.where(F.col("quote_date").isNotNull()).withColumn("value", parse_quote("quote"))
    first = (dated.groupBy("instrument", "quote_date")
             .agg(F.min(F.struct("source", "line_no", "value")).alias("_l"))
             .select("instrument", "quote_date", F.col("_l.value").alias("value")))
    return align.positions(first, ["instrument"], "quote_date", "seq")


def unparsable_report(raw: DataFrame) -> DataFrame:
    """Per source, the dated quote texts that do not read as numbers."""
    dated = raw.where(F.col("quote_date").isNotNull())
    bad = dated.where(parse_quote("quote").isNull())
    return bad.groupBy("source", "quote").agg(F.count(F.lit(1)).alias("n_lines"))


def quote_calendar(quotes: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Per instrument, every date from its first to its last quote date (or to
    ``until`` where that is later) with
    the latest non-NULL value on or before it (``filled`` where the date has
    no non-NULL quote of its own)."""
    bounds = quotes.groupBy("instrument").agg(F.min("quote_date").alias("_s"), F.greatest(F.max("quote_date"), F.lit(until).cast("date")).alias("_e"))
    spine = align.daily_spine(bounds, ["instrument"], "_s", "_e", "date")
    own = quotes.select("instrument", F.col("quote_date").alias("date"), "value")
    joined = spine.join(own, ["instrument", "date"], "left").withColumn("filled", F.col("value").isNull())
    return align.fill_forward(joined, ["value"], ["instrument"], "date")


def merged_series(quotes: DataFrame) -> DataFrame:
    """One wide row per date on which any base instrument has a row."""
    base = quotes.where(F.col("instrument").isin(INSTRUMENTS))
    return (base.groupBy(F.col("quote_date").alias("date"))
            .pivot("instrument", INSTRUMENTS).agg(F.first("value"))
            .select("date", *INSTRUMENTS))


def build_market_table(quotes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per grid, a daily spine over its target dates with the six quotes and
    three price targets filled forward, and supply attached unfilled.

    Quotes are filled forward per instrument on their own calendar first, so
    a value dated before a grid's spine still counts. That calendar (one row
    per date up to the last target date, independent of the number of grids) is
    equi-joined to every grid's spine on date.
    """
    last = targets.agg(F.max("date")).first()[0]
    cal = quote_calendar(quotes.where(F.col("instrument").isin(INSTRUMENTS)), last)
    wide = (cal.groupBy("date").pivot("instrument", INSTRUMENTS).agg(F.first("value"))
            .select("date", *INSTRUMENTS))
    t = targets_of(targets)
    bounds = t.groupBy("grid_id").agg(F.min("date").alias("_s"), F.max("date").alias("_e"))
    spine = align.daily_spine(bounds, ["grid_id"], "_s", "_e", "date")
    out = (spine.join(t.select("grid_id", "date", *PRICE_TARGETS, "supply"), ["grid_id", "date"], "left")
           .join(wide, "date", "left"))
    out = align.fill_forward(out, [*INSTRUMENTS, *PRICE_TARGETS], ["grid_id"], "date")
    return out.select("grid_id", "date", *MARKET_COLUMNS)


def market_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_market_table(parsed_quotes(_quotes_raw(spark, data_dir)),
                              read_table(spark, data_dir, "grid_targets"))


# ---- query jobs ----

def market_quotes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feeds into one quote per instrument and day; write the
    parsed table and a report of unparsable texts per source."""
    raw = _quotes_raw(spark, data_dir)
    job = run_name("market_quotes_ingest")
    materialise(spark, unparsable_report(raw), job, "unparsable")
    return materialise(spark, parsed_quotes(raw), job, "quotes")


def quote_feed_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each single-instrument feed's dated body (four header and two footer
    lines dropped by position), renumbered oldest first."""
    raw = _quotes_raw(spark, data_dir).where(F.col("source").isin(SINGLE_FEEDS))
    order = [F.col("line_no"), F.col("quote_date"), F.col("quote")]
    body = align.trim_rows(raw, ["source"], order, 4, -2)
    return align.chronological(body, ["source"], order, "pos").select(
        "source", "pos", "line_no", "quote_date", "quote")


def quote_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar of every instrument's quote, filled forward."""
    return quote_calendar(parsed_quotes(_quotes_raw(spark, data_dir))).select(
        "instrument", "date", "value", "filled")


def market_merge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of the six base instruments on date, without filling."""
    return merged_series(parsed_quotes(_quotes_raw(spark, data_dir)))


def quote_local_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """LNG and gold in local currency at the same day's exchange rate."""
    merged = merged_series(parsed_quotes(_quotes_raw(spark, data_dir))).withColumn("_k", F.lit(0))
    bounds = merged.groupBy("_k").agg(F.min("date").alias("_s"), F.max("date").alias("_e"))
    spine = align.daily_spine(bounds, ["_k"], "_s", "_e", "date")
    filled = align.fill_forward(spine.join(merged, ["_k", "date"], "left"), INSTRUMENTS, ["_k"], "date")
    return filled.select("date", (F.col("lng") * F.col("usd")).alias("lng_local"),
                         (F.col("gold") * F.col("usd")).alias("gold_local"))


def quote_inverse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold and exchange-rate quotes inverted and scaled by 1000."""
    q = parsed_quotes(_quotes_raw(spark, data_dir)).where(F.col("instrument").isin("gold", "usd"))
    return q.select("instrument", "quote_date", "value", invert_rate("value", 1000.0).alias("inv"))


def market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and price targets per grid on a daily calendar, written as a table."""
    return materialise(spark, market_table_frame(spark, data_dir), run_name("market_table"), "table",
                       partition_cols=["grid_id"])


def quote_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the market-table columns per grid."""
    return correlate.corr_matrix(market_table_frame(spark, data_dir), MARKET_COLUMNS, ["grid_id"])


def quote_lagged_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each grid's daily mean price with each quote 0 and 30 days earlier."""
    return correlate.lagged_corr(market_table_frame(spark, data_dir), INSTRUMENTS, "smp_mean", [0, 30],
                                 ["grid_id"], "date").select("grid_id", "instrument", "k", "r", "n")


def quote_best_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and quote, the lag within +-60 days maximising the raw cross-product with smp_mean."""
    return correlate.best_lag(market_table_frame(spark, data_dir), INSTRUMENTS, "smp_mean", 60,
                              ["grid_id"], "date")


def quote_circular_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's filled daily series shifted circularly by 30 positions."""
    cal = quote_calendar(parsed_quotes(_quotes_raw(spark, data_dir))).select("instrument", "date", "value")
    return align.circular_shift(cal, "value", 30, ["instrument"], "date").select(
        "instrument", "date", "value", "shifted")
