"""What positions opened in each regime earned, whatever the regime at exit.

Closing fills use up the oldest open size first. With running totals this needs
no walk over the fills: on a line of all size ever opened in a book, each open
covers the stretch from the total before it to the total after it, and each
close covers the stretch that it used up. Stretches that overlap are matched by
the length of the overlap.

A book is an account's long or short side in one coin; one may hold a large part
of all fills. The running totals are therefore made within days and then carried
over the days, and the line is cut into sections that are joined apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import nan_to_null, utc_day
from regimeflow.operators.relations import domain, ordered_small
from regimeflow.plans.dynamics import labelled_fills
from regimeflow.schema import CLOSE_LONG, CLOSE_SHORT, OPEN_LONG, OPEN_SHORT, REGIMES
from regimeflow.session import shared_dir

UNKNOWN = "Unknown"
BOOK = ["account", "coin", "side"]

# Sizes are added up as decimals, so that a position closed in full leaves nothing.
SIZE, TOTAL = "decimal(28,12)", "decimal(34,12)"


def book_fills(raw: DataFrame, index: DataFrame) -> DataFrame:
    """Every fill of the long and short books once, with its day's regime.

    ``opened`` and ``closed`` are its size, 0 where that is NaN or not positive;
    ``pnl`` is 0 where PnL or fee are missing.
    """
    known = F.col("direction").isin(OPEN_LONG, CLOSE_LONG, OPEN_SHORT, CLOSE_SHORT)
    is_open = F.col("direction").isin(OPEN_LONG, OPEN_SHORT)
    size = F.when(~F.isnan("size_tokens") & (F.col("size_tokens") > 0), F.col("size_tokens")).otherwise(0.0).cast(SIZE)
    columns = ["account", "coin", "direction", "size_tokens", "exec_price", "closed_pnl", "fee", "exec_time"]
    return labelled_fills(raw, index, columns).where(known).select(
        F.lower("account").alias("account"),
        "coin",
        F.when(F.col("direction").isin(OPEN_LONG, CLOSE_LONG), "long").otherwise("short").alias("side"),
        utc_day("exec_time").alias("day"),
        "exec_time",
        "trade_id",
        is_open.alias("is_open"),
        F.when(is_open, size).otherwise(0).cast(SIZE).alias("opened"),
        F.when(~is_open, size).otherwise(0).cast(SIZE).alias("closed"),
        F.coalesce("label", F.lit(UNKNOWN)).alias("regime"),
        F.coalesce(nan_to_null("closed_pnl") - nan_to_null("fee"), F.lit(0.0)).alias("pnl"),
        "exec_price",
    )


def by_day(fills: DataFrame) -> DataFrame:
    """``fills`` with each day of a book together and in order, as all steps below need them."""
    return fills.repartition(*BOOK, "day").sortWithinPartitions(*BOOK, "day", "exec_time", "trade_id")


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` on the executors' disks for as long as they are needed.

    They are written at once, since a later plan knows only of rows already stored
    how they are partitioned and sorted, and so does neither again.
    """
    kept = rows.persist(StorageLevel.DISK_ONLY)
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()


def book_stretches(fills: DataFrame) -> DataFrame:
    """``fills`` with the stretch ``start`` to ``end`` of the book's line that each
    covers, the ``rest`` of a close that found no open size, and the ``section``
    length that cuts the line into about as many parts as the book has days.

    The rests of a book add up to the greatest lead that its closed total ever
    had over its opened total; what was used up is the closed total less that.
    """
    so_far = Window.partitionBy(*BOOK, "day").orderBy("exec_time", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        fills.withColumn("o", F.sum("opened").over(so_far).cast(TOTAL))
        .withColumn("c", F.sum("closed").over(so_far).cast(TOTAL))
        .withColumn("ahead", (F.col("c") - F.col("o")).cast(TOTAL))
        .withColumn("lead", F.max("ahead").over(so_far))
        .withColumn("lead_before", F.max("ahead").over(before))
    )
    days = rows.groupBy(*BOOK, "day").agg(
        F.sum("opened").cast(TOTAL).alias("day_o"), F.sum("closed").cast(TOTAL).alias("day_c"), F.max("ahead").alias("day_lead")
    )
    # One row per book and day: these windows are bounded by the calendar.
    book, earlier = Window.partitionBy(*BOOK), Window.partitionBy(*BOOK).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(TOTAL)
    carried = (
        days.withColumn("o0", F.coalesce(F.sum("day_o").over(earlier), zero).cast(TOTAL))
        .withColumn("c0", F.coalesce(F.sum("day_c").over(earlier), zero).cast(TOTAL))
        .withColumn("lead0", (F.col("c0") - F.col("o0") + F.col("day_lead")).cast(TOTAL))
        .withColumn("rest0", F.greatest(zero, F.max("lead0").over(earlier)))
        .withColumn("section", (F.sum("day_o").over(book) / F.count(F.lit(1)).over(book)).cast("double"))
        .select(*BOOK, "day", "o0", "c0", "rest0", "section")
    )
    ahead0 = F.col("c0") - F.col("o0")
    rests = F.greatest("rest0", (ahead0 + F.col("lead")).cast(TOTAL))
    rests_before = F.greatest("rest0", (ahead0 + F.col("lead_before")).cast(TOTAL))
    end = F.when(F.col("is_open"), F.col("o0") + F.col("o")).otherwise(F.col("c0") + F.col("c") - rests).cast(TOTAL)
    rest = F.when(F.col("is_open"), zero).otherwise(rests - rests_before).cast(TOTAL)
    return (
        rows.join(carried, [*BOOK, "day"])
        .withColumns({"end": end, "rest": rest})
        .withColumn("start", (F.col("end") - F.col("opened") - F.col("closed") + F.col("rest")).cast(TOTAL))
        .drop("o", "c", "ahead", "lead", "lead_before", "o0", "c0", "rest0")
    )


def open_runs(stretches: DataFrame) -> DataFrame:
    """Stretches of opens, those of a day that follow each other in the same
    regime put together."""
    opens = stretches.where("is_open and opened > 0")
    order = Window.partitionBy(*BOOK, "day").orderBy("exec_time", "trade_id")
    turned = F.coalesce((F.lag("regime").over(order) != F.col("regime")).cast("int"), F.lit(0))
    runs = opens.withColumn("turned", turned).withColumn("run", F.sum("turned").over(order))
    return runs.groupBy(*BOOK, "day", "run", "regime", "section").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def _sections(stretches: DataFrame) -> DataFrame:
    """``stretches`` once for each section of the line that they touch."""
    first, last = (F.floor(F.col(c).cast("double") / F.col("section")) for c in ("start", "end"))
    return stretches.withColumn("first_part", first).withColumn("part", F.explode(F.sequence(first, last)))


def matched_sums(stretches: DataFrame) -> DataFrame:
    """Closed USD and net PnL of the regimes of entry and exit that occur."""
    closes = stretches.where("not is_open")
    opened = _sections(open_runs(stretches)).select(
        *BOOK, "part", F.col("first_part").alias("o_first"), F.col("start").alias("o_start"), F.col("end").alias("o_end"), F.col("regime").alias("entry")
    )
    # Overlapping stretches share the later one of their first sections.
    overlap = (F.least("end", "o_end") - F.greatest("start", "o_start")).cast("double")
    matched = (
        _sections(closes.where("end > start"))
        .join(opened, [*BOOK, "part"])
        .where((F.col("part") == F.greatest("first_part", "o_first")) & (F.least("end", "o_end") > F.greatest("start", "o_start")))
        .select("entry", "regime", "pnl", "exec_price", "closed", overlap.alias("size"))
    )
    unmatched = closes.where("rest > 0 or closed = 0").select(
        F.lit(UNKNOWN).alias("entry"), "regime", "pnl", "exec_price", "closed", F.col("rest").cast("double").alias("size")
    )
    share = F.when(F.col("closed") > 0, F.col("size") / F.col("closed").cast("double")).otherwise(1.0)
    return (
        matched.union(unmatched)
        .groupBy(F.col("entry").alias("entry_sentiment"), F.col("regime").alias("exit_sentiment"))
        .agg(F.sum(F.col("exec_price") * F.col("size")).alias("closed_usd"), F.sum(F.col("pnl") * share).alias("net_pnl"))
    )


def entry_regime_pnl(spark: SparkSession, raw: DataFrame, index: DataFrame) -> DataFrame:
    """Closed USD and net PnL by the regime in which the position was opened and
    the one in which it was closed, ``Unknown`` included: 36 rows.

    A close's PnL and USD are split in proportion to the size it takes from each
    open. Size that no earlier open covers, and closes without a valid size (with
    0 USD), count as opened in an unknown regime.
    """
    shared_dir(spark)
    with stored(by_day(book_fills(raw, index))) as fills, stored(book_stretches(fills)) as stretches:
        sums = matched_sums(stretches).checkpoint()
    names = [*REGIMES, UNKNOWN]
    exits = F.inline(F.array(*[F.struct(F.lit(i).alias("exit_order"), F.lit(r).alias("exit_sentiment")) for i, r in enumerate(names)]))
    grid = domain(spark, "entry_sentiment", names, "entry_order").select("entry_sentiment", "entry_order", exits)
    out = ordered_small(grid.join(F.broadcast(sums), ["entry_sentiment", "exit_sentiment"], "left"), "entry_order", "exit_order")
    value = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    return out.select("entry_sentiment", "exit_sentiment", value("closed_usd"), value("net_pnl"))
