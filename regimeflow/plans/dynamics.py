"""Regime dynamics of the daily index: labels per day, transitions, spells.

A day's label is its regime when all its index rows carry the same
non-NULL regime; otherwise the day has no label. Everything here works on
one row per calendar day, so the inputs are bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import parse_day_first_wallclock, sum_or_zero, win_rate
from regimeflow.operators.relations import domain, ordered_small
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.schema import REGIMES


def day_labels(index: DataFrame) -> DataFrame:
    """``date, label`` for every index date; label NULL when the date's rows
    disagree or any of them has no regime."""
    per_date = index.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("sentiment").alias("_nn"),
        F.min("sentiment").alias("_lo"),
        F.max("sentiment").alias("_hi"),
    )
    label = F.when((F.col("_n") == F.col("_nn")) & (F.col("_lo") == F.col("_hi")), F.col("_lo"))
    return per_date.select("date", label.alias("label"))


def labelled_fills(raw: DataFrame, index: DataFrame, columns: list[str]) -> DataFrame:
    """``trade_id`` and ``columns`` of every fill, once however often it was
    delivered, with its wall-clock ``date`` and that day's ``label`` (NULL if the
    day has none or the fill no valid time)."""
    fills = raw.select("trade_id", *columns, F.to_date(parse_day_first_wallclock("ts_ist")).alias("date"))
    return fills.dropDuplicates(["trade_id"]).join(day_labels(index), "date", "left")


def transitions(index: DataFrame) -> DataFrame:
    """``from_sentiment, to_sentiment`` for each labelled day d whose next
    calendar day d + 1 is labelled too."""
    labels = day_labels(index).where(F.col("label").isNotNull())
    nxt = labels.select(F.date_sub("date", 1).alias("date"), F.col("label").alias("to_sentiment"))
    return labels.join(nxt, "date").select(F.col("label").alias("from_sentiment"), "to_sentiment")


def _regime_pairs(spark: SparkSession) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(i).alias("to_order"), F.lit(r).alias("to_sentiment")) for i, r in enumerate(REGIMES)])
    return domain(spark, "from_sentiment", REGIMES, "from_order").select("from_sentiment", "from_order", F.inline(cells))


def regime_transition_matrix(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Counts and row shares of day-to-day regime moves, all 25 pairs."""
    counts = transitions(index).groupBy("from_sentiment", "to_sentiment").agg(F.count(F.lit(1)).alias("transitions"))
    grid = _regime_pairs(spark).join(counts, ["from_sentiment", "to_sentiment"], "left")
    grid = grid.withColumn("transitions", F.coalesce("transitions", F.lit(0).cast("long")))
    row_total = F.sum("transitions").over(Window.partitionBy("from_sentiment"))
    share = F.when(row_total > 0, F.lit(100.0) * F.col("transitions") / row_total)
    return ordered_small(grid.withColumn("share_pct", share), "from_order", "to_order").select(
        "from_sentiment", "to_sentiment", "transitions", "share_pct"
    )


DAY_LABELS_CTE = """,
day_labels AS (
  SELECT date, CASE WHEN count(*) = count(sentiment) AND min(sentiment) = max(sentiment) THEN min(sentiment) END AS label
  FROM clean_index WHERE date IS NOT NULL GROUP BY date)
"""

REGIME_TRANSITION_MATRIX_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + """,
t AS (SELECT a.label AS from_sentiment, b.label AS to_sentiment, count(*) AS n
      FROM day_labels a JOIN day_labels b ON b.date = a.date + 1
      WHERE a.label IS NOT NULL AND b.label IS NOT NULL GROUP BY ALL),
g AS (SELECT f.sentiment AS from_sentiment, f.regime_order AS fo, x.sentiment AS to_sentiment, x.regime_order AS tor,
             CAST(coalesce(t.n, 0) AS BIGINT) AS transitions
      FROM regimes f CROSS JOIN regimes x LEFT JOIN t ON t.from_sentiment = f.sentiment AND t.to_sentiment = x.sentiment)
SELECT from_sentiment, to_sentiment, transitions,
       CASE WHEN sum(transitions) OVER (PARTITION BY from_sentiment) > 0
            THEN 100.0 * transitions / sum(transitions) OVER (PARTITION BY from_sentiment) END AS share_pct
FROM g ORDER BY fo, tor
"""


def labelled_runs(index: DataFrame) -> DataFrame:
    """``date, label, _island`` for each labelled day; consecutive days with
    the same label share an ``_island`` value (gaps and islands over one row
    per day)."""
    labels = day_labels(index).where(F.col("label").isNotNull())
    order = Window.partitionBy("label").orderBy("date")
    return labels.withColumn("_island", F.date_sub("date", F.row_number().over(order).cast("int")))


def regime_spells(index: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days with the same label."""
    runs = labelled_runs(index)
    return (
        runs.groupBy("label", "_island")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"))
        .select("start_date", F.col("label").alias("sentiment"), "end_date", "days")
        .orderBy("start_date")
    )


REGIME_SPELLS_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + """,
l AS (SELECT date, label, date - CAST(row_number() OVER (PARTITION BY label ORDER BY date) AS INTEGER) AS island
      FROM day_labels WHERE label IS NOT NULL)
SELECT min(date) AS start_date, label AS sentiment, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM l GROUP BY label, island ORDER BY start_date
"""


def regime_survival(index: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the chance that a regime lasts longer than a
    number of days: one row per regime and length at which a spell ended.

    A spell whose next day has no label (a gap, an unlabelled day, the end of the
    index) has not been seen to end and counts as at risk only up to its length.
    Spells that begin after an unlabelled day are left out.
    """
    labels = day_labels(index).where(F.col("label").isNotNull())
    next_to = lambda shift, name: labels.select(F.date_add("date", shift).alias(name), F.lit(True).alias(f"has_{name}"))
    spells = regime_spells(index).join(next_to(1, "start_date"), "start_date").join(next_to(-1, "end_date"), "end_date", "left")
    lengths = spells.groupBy("sentiment", "days").agg(F.count(F.lit(1)).alias("spells"), F.count("has_end_date").alias("ended"))
    # One row per regime and length: windows bounded by the calendar.
    longer = Window.partitionBy("sentiment").orderBy(F.desc("days"))
    up_to = Window.partitionBy("sentiment").orderBy("days")
    risk = lengths.withColumn("at_risk", F.sum("spells").over(longer)).where("ended > 0")
    # Where every spell at risk ended, the chance is 0 from there on.
    logs = F.sum(F.when(F.col("ended") < F.col("at_risk"), F.log1p(-F.col("ended") / F.col("at_risk")))).over(up_to)
    none_left = F.max(F.col("ended") == F.col("at_risk")).over(up_to)
    survival = F.when(none_left, 0.0).otherwise(F.exp(logs))
    order = F.array_position(F.array(*map(F.lit, REGIMES)), F.col("sentiment"))
    return ordered_small(risk.select("sentiment", "days", "at_risk", "ended", survival.alias("survival")), order, "days")


REGIME_SURVIVAL_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + """,
l AS (SELECT date, label, date - CAST(row_number() OVER (PARTITION BY label ORDER BY date) AS INTEGER) AS island
      FROM day_labels WHERE label IS NOT NULL),
spells AS (SELECT label, min(date) AS d0, max(date) AS d1, CAST(count(*) AS INTEGER) AS days FROM l GROUP BY label, island),
seen AS (SELECT label, days, EXISTS (SELECT 1 FROM l WHERE l.date = d1 + 1) AS ended
         FROM spells WHERE EXISTS (SELECT 1 FROM l WHERE l.date = d0 - 1)),
k AS (SELECT label, days, count(*) FILTER (WHERE ended) AS ended FROM seen GROUP BY label, days HAVING count(*) FILTER (WHERE ended) > 0),
r AS (SELECT k.*, (SELECT count(*) FROM seen s WHERE s.label = k.label AND s.days >= k.days) AS at_risk FROM k)
SELECT label AS sentiment, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY label ORDER BY days) AS survival
FROM r ORDER BY sentiment, days
"""


def day_kinds(index: DataFrame) -> DataFrame:
    """``date, day_kind`` for each labelled day: 'change' when its label
    differs from the day before's, 'stable' when it equals it, 'unknown'
    when the day before has no label."""
    labels = day_labels(index)
    prev = labels.select(F.date_add("date", 1).alias("date"), F.col("label").alias("_prev"))
    return labels.where(F.col("label").isNotNull()).join(prev, "date", "left").select(
        "date",
        F.when(F.col("_prev").isNull(), "unknown").when(F.col("_prev") == F.col("label"), "stable").otherwise("change").alias("day_kind"),
    )


def regime_change_day_pnl(spark: SparkSession, index: DataFrame, tagged_realized: DataFrame) -> DataFrame:
    """Net PnL on labelled days whose label differs from the day before
    ('change'), equals it ('stable'), or whose day before has none
    ('unknown')."""
    kinds = day_kinds(index)
    x = F.col("net_pnl")
    agg = tagged_realized.join(F.broadcast(kinds), "date").groupBy("day_kind").agg(
        F.count_distinct("date").alias("days"), F.count(x).alias("trades"), F.avg(x).alias("mean_pnl"), win_rate(x).alias("win_rate")
    )
    names = domain(spark, "day_kind", ["change", "stable", "unknown"], "kind_order")
    out = ordered_small(names.join(agg, "day_kind", "left"), "kind_order")
    zero = F.lit(0).cast("long")
    return out.select("day_kind", F.coalesce("days", zero).alias("days"), F.coalesce("trades", zero).alias("trades"), "mean_pnl", "win_rate")


REGIME_CHANGE_DAY_PNL_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + """,
kinds AS (SELECT a.date, CASE WHEN b.label IS NULL THEN 'unknown' WHEN b.label = a.label THEN 'stable' ELSE 'change' END AS day_kind
          FROM day_labels a LEFT JOIN day_labels b ON b.date = a.date - 1 WHERE a.label IS NOT NULL),
agg AS (SELECT day_kind, count(DISTINCT t.date) AS days, count(net_pnl) AS trades, avg(net_pnl) AS mean_pnl,
               count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate
        FROM tagged_realized t JOIN kinds k ON k.date = t.date GROUP BY day_kind),
names AS (SELECT * FROM (VALUES ('change', 0), ('stable', 1), ('unknown', 2)) v(day_kind, o))
SELECT n.day_kind, CAST(coalesce(days, 0) AS BIGINT) AS days, CAST(coalesce(trades, 0) AS BIGINT) AS trades, mean_pnl, win_rate
FROM names n LEFT JOIN agg USING (day_kind) ORDER BY n.o
"""


# Bands of spell age in days (first day of a spell is day 1), each named by
# its range and starting at the lower bound given beside it.
AGE_BANDS = [("1", 1), ("2-3", 2), ("4-7", 4), ("8-14", 8), ("15-30", 15), ("31+", 31)]


def spell_days(index: DataFrame) -> DataFrame:
    """``date, sentiment, spell_day`` for each labelled day: its regime and
    how many days the regime's current spell has lasted, 1 on its first day.
    Both windows run over one row per day, and the second reuses the
    first's partitioning by label."""
    runs = labelled_runs(index)
    start = F.min("date").over(Window.partitionBy("label", "_island"))
    return runs.select("date", F.col("label").alias("sentiment"), (F.datediff("date", start) + 1).alias("spell_day"))


def age_band(spell_day: str = "spell_day") -> Column:
    """The ``AGE_BANDS`` name of a spell age in days."""
    band = None
    for name, lower in reversed(AGE_BANDS):
        band = F.when(F.col(spell_day) >= lower, name) if band is None else band.when(F.col(spell_day) >= lower, name)
    return band


def regime_age_pnl(spark: SparkSession, index: DataFrame, realized: DataFrame) -> DataFrame:
    """Realized net PnL by regime and by how long that regime's spell had
    lasted on the trade's day: do traders do better early in a fear or
    greed spell, or once it has settled in?

    Each realized trade counts once, under its day's label (a day whose
    index rows disagree or lack a regime has none, and its trades are left
    out). ``days`` counts the labelled days in each cell whether or not
    anyone traded. All 5 x 6 cells are returned; empty ones have 0 days,
    trades and total and NULL mean and win rate.

    The per-day side has one row per calendar day, so it is broadcast and
    the trades are never shuffled for the join; the grouping combines map
    side, so a day holding most trades costs no single task more than its
    share of the scan.
    """
    ages = spell_days(index).withColumn("age_band", age_band())
    days = ages.groupBy("sentiment", "age_band").agg(F.count(F.lit(1)).alias("days"))
    x = F.col("net_pnl")
    cells = realized.join(F.broadcast(ages), "date").groupBy("sentiment", "age_band").agg(
        F.count(F.lit(1)).alias("trades"),
        sum_or_zero(x).alias("total_pnl"),
        F.avg(x).alias("mean_pnl"),
        win_rate(x).alias("win_rate"),
    )
    bands = F.array(*[F.struct(F.lit(i).alias("band_order"), F.lit(name).alias("age_band")) for i, (name, _) in enumerate(AGE_BANDS)])
    grid = domain(spark, "sentiment", REGIMES, "regime_order").select("sentiment", "regime_order", F.inline(bands))
    out = grid.join(days, ["sentiment", "age_band"], "left").join(cells, ["sentiment", "age_band"], "left")
    zero = F.lit(0).cast("long")
    return ordered_small(out, "regime_order", "band_order").select(
        "sentiment",
        "age_band",
        F.coalesce("days", zero).alias("days"),
        F.coalesce("trades", zero).alias("trades"),
        F.coalesce("total_pnl", F.lit(0.0)).alias("total_pnl"),
        "mean_pnl",
        "win_rate",
    )


REGIME_AGE_PNL_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + """,
l AS (SELECT date, label, date - CAST(row_number() OVER (PARTITION BY label ORDER BY date) AS INTEGER) AS island
      FROM day_labels WHERE label IS NOT NULL),
ages AS (SELECT date, label AS sentiment, CAST(date - min(date) OVER (PARTITION BY label, island) AS INTEGER) + 1 AS spell_day FROM l),
banded AS (SELECT date, sentiment,
                  CASE WHEN spell_day >= 31 THEN '31+' WHEN spell_day >= 15 THEN '15-30' WHEN spell_day >= 8 THEN '8-14'
                       WHEN spell_day >= 4 THEN '4-7' WHEN spell_day >= 2 THEN '2-3' ELSE '1' END AS age_band
           FROM ages),
d AS (SELECT sentiment, age_band, count(*) AS days FROM banded GROUP BY sentiment, age_band),
t AS (SELECT b.sentiment, b.age_band, count(*) AS trades, sum(r.net_pnl) AS total_pnl, avg(r.net_pnl) AS mean_pnl,
             count(*) FILTER (WHERE r.net_pnl > 0) / count(*) AS win_rate
      FROM realized r JOIN banded b ON b.date = r.date GROUP BY b.sentiment, b.age_band),
bands AS (SELECT * FROM (VALUES ('1', 0), ('2-3', 1), ('4-7', 2), ('8-14', 3), ('15-30', 4), ('31+', 5)) v(age_band, band_order))
SELECT g.sentiment, bands.age_band, CAST(coalesce(d.days, 0) AS BIGINT) AS days, CAST(coalesce(t.trades, 0) AS BIGINT) AS trades,
       coalesce(t.total_pnl, 0) AS total_pnl, t.mean_pnl, t.win_rate
FROM regimes g CROSS JOIN bands
LEFT JOIN d ON d.sentiment = g.sentiment AND d.age_band = bands.age_band
LEFT JOIN t ON t.sentiment = g.sentiment AND t.age_band = bands.age_band
ORDER BY g.regime_order, bands.band_order
"""


# Bands of the day-over-day index move in points, each named and starting
# at the lower bound given beside it (the first band has no lower bound).
MOVE_BANDS = [("fall 10+", None), ("fall 3-9", -9), ("flat", -2), ("rise 3-9", 3), ("rise 10+", 10)]


def day_values(index: DataFrame) -> DataFrame:
    """``date, value`` for every index date; value NULL when the date's rows
    disagree or any of them has no index value."""
    per_date = index.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("fg_value").alias("_nn"),
        F.min("fg_value").alias("_lo"),
        F.max("fg_value").alias("_hi"),
    )
    value = F.when((F.col("_n") == F.col("_nn")) & (F.col("_lo") == F.col("_hi")), F.col("_lo"))
    return per_date.select("date", value.alias("value"))


def index_moves(index: DataFrame) -> DataFrame:
    """``date, move, move_band`` for each day with a value whose previous
    calendar day has one too: the index change into that day."""
    values = day_values(index).where(F.col("value").isNotNull())
    prev = values.select(F.date_add("date", 1).alias("date"), F.col("value").alias("_prev"))
    moves = values.join(prev, "date").select("date", (F.col("value") - F.col("_prev")).alias("move"))
    band = None
    for name, lower in reversed(MOVE_BANDS):
        cond = F.lit(True) if lower is None else F.col("move") >= lower
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return moves.withColumn("move_band", band)


def index_move_pnl(spark: SparkSession, index: DataFrame, realized: DataFrame) -> DataFrame:
    """Realized net PnL on days after the index fell sharply, fell, held,
    rose or rose sharply from the day before: do traders gain or lose when
    sentiment swings?

    A day counts when it and the calendar day before each have one agreed
    index value. Each realized trade counts once, under its day's band;
    ``days`` counts the days in each band whether or not anyone traded.
    All five bands are returned; empty ones have 0 days, trades and total.

    The per-day side holds one row per calendar day and is broadcast, so the
    trades are not shuffled for the join and are combined map side before
    the grouping shuffle.
    """
    moves = index_moves(index)
    days = moves.groupBy("move_band").agg(F.count(F.lit(1)).alias("days"))
    x = F.col("net_pnl")
    cells = realized.join(F.broadcast(moves), "date").groupBy("move_band").agg(
        F.count(F.lit(1)).alias("trades"),
        sum_or_zero(x).alias("total_pnl"),
        F.avg(x).alias("mean_pnl"),
        win_rate(x).alias("win_rate"),
    )
    names = domain(spark, "move_band", [name for name, _ in MOVE_BANDS], "band_order")
    out = names.join(days, "move_band", "left").join(cells, "move_band", "left")
    zero = F.lit(0).cast("long")
    return ordered_small(out, "band_order").select(
        "move_band",
        F.coalesce("days", zero).alias("days"),
        F.coalesce("trades", zero).alias("trades"),
        F.coalesce("total_pnl", F.lit(0.0)).alias("total_pnl"),
        "mean_pnl",
        "win_rate",
    )


INDEX_MOVE_PNL_SQL = CLEAN_RELATIONS_SQL + """,
day_values AS (
  SELECT date, CASE WHEN count(*) = count(fg_value) AND min(fg_value) = max(fg_value) THEN min(fg_value) END AS value
  FROM clean_index WHERE date IS NOT NULL GROUP BY date),
moves AS (SELECT a.date, a.value - b.value AS move
          FROM day_values a JOIN day_values b ON b.date = a.date - 1
          WHERE a.value IS NOT NULL AND b.value IS NOT NULL),
banded AS (SELECT date, CASE WHEN move >= 10 THEN 'rise 10+' WHEN move >= 3 THEN 'rise 3-9' WHEN move >= -2 THEN 'flat'
                             WHEN move >= -9 THEN 'fall 3-9' ELSE 'fall 10+' END AS move_band
           FROM moves),
d AS (SELECT move_band, count(*) AS days FROM banded GROUP BY move_band),
t AS (SELECT b.move_band, count(*) AS trades, sum(r.net_pnl) AS total_pnl, avg(r.net_pnl) AS mean_pnl,
             count(*) FILTER (WHERE r.net_pnl > 0) / count(*) AS win_rate
      FROM realized r JOIN banded b ON b.date = r.date GROUP BY b.move_band),
names AS (SELECT * FROM (VALUES ('fall 10+', 0), ('fall 3-9', 1), ('flat', 2), ('rise 3-9', 3), ('rise 10+', 4)) v(move_band, o))
SELECT n.move_band, CAST(coalesce(d.days, 0) AS BIGINT) AS days, CAST(coalesce(t.trades, 0) AS BIGINT) AS trades,
       coalesce(t.total_pnl, 0) AS total_pnl, t.mean_pnl, t.win_rate
FROM names n LEFT JOIN d ON d.move_band = n.move_band LEFT JOIN t ON t.move_band = n.move_band
ORDER BY n.o
"""


#: Calendar days over which coin prices are followed after a day of a regime.
HORIZONS = [1, 7, 30]


def forward_return_by_sentiment(spark: SparkSession, index: DataFrame, raw: DataFrame) -> DataFrame:
    """How coin prices move in the days after a day of each regime.

    A coin's price on a date is that of its last fill (ties: greatest trade id).
    A return, in percent, needs a price on both dates and a label on the first;
    nothing carries over a gap. All 5 x 3 cells are returned; ``up_pct`` is the
    percentage of returns above 0.

    The fills are scanned once. The windows run over one row per coin and day,
    so a coin's partition is bounded by the calendar.
    """
    fills = raw.select("coin", F.to_date(parse_day_first_wallclock("ts_ist")).alias("date"), "exec_time", "trade_id", "exec_price")
    fills = fills.where(F.col("coin").isNotNull() & F.col("date").isNotNull() & (F.col("exec_price") > 0) & ~F.isnan("exec_price"))
    last = F.max(F.struct("exec_time", "trade_id", "exec_price"))["exec_price"]
    prices = fills.groupBy("coin", "date").agg(last.alias("price"))
    days = Window.partitionBy("coin").orderBy(F.unix_date("date"))
    later = [
        F.struct(F.lit(h).alias("horizon_days"), F.first("price").over(days.rangeBetween(h, h)).alias("later")) for h in HORIZONS
    ]
    moves = prices.select("date", "price", F.array(*later).alias("moves")).select("date", "price", F.inline("moves"))
    labels = day_labels(index).where(F.col("label").isNotNull()).select("date", F.col("label").alias("sentiment"))
    change = 100.0 * (F.col("later") / F.col("price") - 1)
    cells = (
        moves.where(F.col("later").isNotNull())
        .join(F.broadcast(labels), "date")
        .groupBy("sentiment", "horizon_days")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(change).alias("mean_return_pct"),
            F.avg(F.when(change > 0, 100.0).otherwise(0.0)).alias("up_pct"),
        )
    )
    grid = domain(spark, "sentiment", REGIMES, "regime_order")
    grid = grid.select("sentiment", "regime_order", F.explode(F.array(*map(F.lit, HORIZONS))).alias("horizon_days"))
    out = grid.join(cells, ["sentiment", "horizon_days"], "left")
    return ordered_small(out, "regime_order", "horizon_days").select(
        "sentiment", "horizon_days", F.coalesce("n", F.lit(0).cast("long")).alias("observations"), "mean_return_pct", "up_pct"
    )


FORWARD_RETURN_BY_SENTIMENT_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + r""",
fills AS (SELECT coin, exec_time, trade_id, exec_price,
                 CASE WHEN regexp_full_match(ts_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
                      THEN CAST(try_strptime(ts_ist, '%d-%m-%Y %H:%M') AS DATE) END AS date
          FROM trade_fills WHERE exec_price > 0 AND NOT isnan(exec_price) AND coin IS NOT NULL),
prices AS (SELECT coin, date, exec_price AS price FROM fills WHERE date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY coin, date
                                      ORDER BY exec_time DESC NULLS LAST, trade_id DESC NULLS LAST, exec_price DESC) = 1),
horizons AS (SELECT * FROM (VALUES (1), (7), (30)) v(h)),
returns AS (SELECT l.label, h, 100.0 * (b.price / a.price - 1) AS change
            FROM prices a JOIN day_labels l ON l.date = a.date AND l.label IS NOT NULL CROSS JOIN horizons
            JOIN prices b ON b.coin = a.coin AND b.date = a.date + h)
SELECT r.sentiment, h.h AS horizon_days, CAST(count(change) AS BIGINT) AS observations, avg(change) AS mean_return_pct,
       100.0 * count(*) FILTER (WHERE change > 0) / nullif(count(change), 0) AS up_pct
FROM regimes r CROSS JOIN horizons h LEFT JOIN returns x ON x.label = r.sentiment AND x.h = h.h
GROUP BY r.sentiment, r.regime_order, h.h ORDER BY r.regime_order, h.h
"""


def regime_stationary_distribution(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Long-run regime shares implied by the day-to-day transition matrix.

    The matrix has at most 5 x 5 cells, so it is brought to the driver and
    pi = pi P is solved with NumPy; the observed shares are computed in
    Spark from the daily labels.
    """
    matrix = regime_transition_matrix(spark, index).collect()
    counts = {(r["from_sentiment"], r["to_sentiment"]): r["transitions"] for r in matrix}
    keep = [r for r in REGIMES if sum(counts[(r, t)] for t in REGIMES) > 0]
    shares = {}
    if keep:
        p = np.array([[counts[(a, b)] for b in keep] for a in keep], dtype=float)
        p = p / np.array([sum(counts[(a, t)] for t in REGIMES) for a in keep], dtype=float)[:, None]
        m = len(keep)
        a = np.vstack([p.T - np.eye(m), np.ones((1, m))])
        rhs = np.concatenate([np.zeros(m), [1.0]])
        pi, *_ = np.linalg.lstsq(a, rhs, rcond=None)
        pi = np.clip(pi, 0.0, None)
        pi = pi / pi.sum()
        shares = dict(zip(keep, pi.tolist()))
    labelled = day_labels(index).where(F.col("label").isNotNull())
    observed = labelled.groupBy(F.col("label").alias("sentiment")).agg(F.count(F.lit(1)).alias("_days"))
    observed = observed.withColumn("observed_share", F.col("_days") / F.sum("_days").over(Window.partitionBy()))
    rows = [(r, i, shares[r]) for i, r in enumerate(REGIMES) if r in shares]
    solved = spark.createDataFrame(rows, "sentiment string, regime_order int, share double")
    return ordered_small(solved.join(observed, "sentiment", "left"), "regime_order").select(
        "sentiment", "share", F.coalesce("observed_share", F.lit(0.0)).alias("observed_share")
    )
