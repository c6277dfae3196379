"""Pairs of accounts whose daily net PnL moves together.

The correlation of two daily series over their shared days needs, per pair,
six sums over those days (count, both sums, both sums of squares and the
cross product). Written as matrices over (account x day) they are products
of an account block with the transpose of another:

    n = M_a M_b'   sx = X_a M_b'   sy = M_a X_b'
    sxx = X_a^2 M_b'   syy = M_a X_b^2'   sxy = X_a X_b'

where X holds daily PnL (0 where absent) and M marks the days present.
Accounts are hashed into blocks; every block pair meets in one task of a
grouped Arrow function that builds the two dense blocks and multiplies
them with NumPy. No row per account pair and day is ever produced: an account
is one row with its days as arrays, copied once per block, and tasks emit only
the qualifying pairs.
Each account's values are centred on its own mean first, which keeps the
one-pass variance free of cancellation without changing the correlation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.plans.traders import daily_account_pnl

RESULT_SCHEMA = "account_a string, account_b string, common_days long, pearson_r double"
MIN_COMMON_DAYS = 20

#: A task holds about twenty numbers for each two accounts of its blocks: some 200 MB.
ACCOUNTS_PER_BLOCK = 1000


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson correlation; NaN if either series is constant."""
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return math.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / math.sqrt((x @ x) * (y @ y)))


def _pair_stats(min_days: int):
    def run(table: pa.Table) -> pa.Table:
        lo, hi = table["_lo"][0].as_py(), table["_hi"][0].as_py()
        days = np.unique(pc.list_flatten(table["_d"]).to_numpy())

        def block(b: int):
            part = table.filter(pc.equal(table["_block"], b)).sort_by("account")
            x = np.zeros((len(part), len(days)))
            m = np.zeros((len(part), len(days)))
            r = np.repeat(np.arange(len(part)), pc.list_value_length(part["_d"]).to_numpy())
            c = np.searchsorted(days, pc.list_flatten(part["_d"]).to_numpy())
            x[r, c] = pc.list_flatten(part["_x"]).to_numpy()
            m[r, c] = 1.0
            return part["account"], x, m

        na, xa, ma = block(lo)
        nb, xb, mb = (na, xa, ma) if hi == lo else block(hi)
        n = ma @ mb.T
        sx, sy = xa @ mb.T, ma @ xb.T
        sxx, syy, sxy = (xa * xa) @ mb.T, ma @ (xb * xb).T, xa @ xb.T
        with np.errstate(divide="ignore", invalid="ignore"):
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            cov = sxy - sx * sy / n
            r = cov / np.sqrt(vx * vy)
        keep = n >= min_days
        if hi == lo:
            keep &= np.triu(np.ones_like(n, dtype=bool), k=1)
        # Where a series hardly varies over the shared days, the differences above
        # lose their digits: those pairs are computed from the values themselves.
        flat = keep & ((vx <= 1e-6 * sxx) | (vy <= 1e-6 * syy))
        for a, b in zip(*np.nonzero(flat)):
            shared = (ma[a] > 0) & (mb[b] > 0)
            r[a, b] = _correlation(xa[a, shared], xb[b, shared])
        i, j = np.nonzero(keep)
        a, b = na.take(pa.array(i)), nb.take(pa.array(j))
        ordered = pc.less(a, b)
        return pa.table(
            {
                "account_a": pc.if_else(ordered, a, b),
                "account_b": pc.if_else(ordered, b, a),
                "common_days": n[i, j].astype("int64"),
                "pearson_r": np.clip(r[i, j], -1.0, 1.0),
            }
        )

    return run


def trader_similarity(
    realized: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    accounts_per_block: int = ACCOUNTS_PER_BLOCK,
    blocks: int | None = None,
) -> DataFrame:
    """Account pairs (a < b) with at least ``min_days`` shared trading days
    and the Pearson correlation of their daily net PnL over those days.

    The number of blocks follows the number of accounts, so a dense block
    holds about ``accounts_per_block`` accounts by the days they traded.
    Accounts with fewer than ``min_days`` trading days are left out first: they
    cannot be in any pair.
    """
    of_account = Window.partitionBy("account")
    daily = daily_account_pnl(realized).withColumn("_days", F.count(F.lit(1)).over(of_account)).where(F.col("_days") >= min_days)
    if blocks is None:
        accounts = daily.select("account").distinct().count()
        blocks = max(1, math.ceil(accounts / accounts_per_block))
    centred = daily.withColumn("_x", F.col("daily_pnl") - F.avg("daily_pnl").over(of_account))
    day = F.struct(F.unix_date("date").alias("_d"), "_x")
    series = centred.where(F.col("account").isNotNull()).groupBy("account").agg(F.collect_list(day).alias("_days"))
    rows = series.select(
        "account",
        F.col("_days._d").alias("_d"),
        F.col("_days._x").alias("_x"),
        F.pmod(F.xxhash64("account"), F.lit(blocks)).cast("int").alias("_block"),
    )
    # Copy each row to the block pairs that contain its block.
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    copies = rows.select("*", other).select(
        "account", "_d", "_x", "_block",
        F.least("_block", "_other").alias("_lo"),
        F.greatest("_block", "_other").alias("_hi"),
    )
    pairs = copies.groupBy("_lo", "_hi").applyInArrow(_pair_stats(min_days), RESULT_SCHEMA)
    return pairs.withColumn("pearson_r", F.when(~F.isnan("pearson_r"), F.col("pearson_r")))


TRADER_SIMILARITY_SQL = CLEAN_RELATIONS_SQL + """,
daily AS (SELECT account, date, sum(net_pnl) AS x FROM realized
          WHERE date IS NOT NULL AND net_pnl IS NOT NULL GROUP BY account, date)
SELECT a.account AS account_a, b.account AS account_b, CAST(count(*) AS BIGINT) AS common_days,
       covar_samp(a.x, b.x) / nullif(stddev_samp(a.x) * stddev_samp(b.x), 0) AS pearson_r
FROM daily a JOIN daily b ON a.date = b.date AND a.account < b.account
GROUP BY a.account, b.account HAVING count(*) >= 20
"""
