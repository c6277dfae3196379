"""Whether the regime matters for the same trader.

Net PnL is regressed on the regime with a level of its own for each account. The
levels need no columns: taking each account's means away leaves a problem with
one unknown per regime, whose sums come from one row per account (how many trades
it made in each regime and what they earned). Errors are clustered by account.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.schema import ALPHA, REGIMES
from regimeflow.session import shared_dir

BASE = "Neutral"
OTHERS = [r for r in REGIMES if r != BASE]


def account_sums(tagged_realized: DataFrame) -> DataFrame:
    """``n`` and ``total`` per account, and ``n0..n4`` and ``total0..total4`` by
    regime, OTHERS first, then BASE."""
    x = F.col("net_pnl")
    sums = [F.count(F.lit(1)).alias("n"), F.sum(x).alias("total")]
    for i, regime in enumerate([*OTHERS, BASE]):
        inside = F.col("sentiment") == regime
        sums += [F.count_if(inside).alias(f"n{i}"), F.sum(F.when(inside, x).otherwise(0.0)).alias(f"total{i}")]
    return tagged_realized.where(x.isNotNull()).groupBy("account").agg(*sums)


def determined(traded_both: np.ndarray) -> bool:
    """Whether accounts that traded in two regimes connect all regimes; only then
    do differences within accounts fix every effect."""
    reached = np.linalg.matrix_power(traded_both.astype(int) + np.eye(len(traded_both), dtype=int), len(traded_both))
    return bool((reached > 0).all())


def regime_effect_within_accounts(spark: SparkSession, tagged_realized: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Effect of each regime on net PnL against Neutral, in USD, with accounts'
    own levels removed; its error clustered by account, and whether it differs
    from 0 by a normal test.

    Effects that the data leave open are NULL, all four of them; errors need two
    accounts that traded in several regimes.
    """
    shared_dir(spark)
    k = len(OTHERS)
    accounts = account_sums(tagged_realized).checkpoint()
    # What accounts add to X'X and X'y, X being the regime indicators less their
    # means: sums of 4 x 4 and 4 numbers, whatever the number of accounts.
    n, total = (lambda i: F.col(f"n{i}")), (lambda i: F.col(f"total{i}"))
    both = [(i, j) for i in range(k + 1) for j in range(k + 1)]
    row = accounts.agg(
        *[F.sum((n(i) if i == j else F.lit(0)) - n(i) * n(j) / F.col("n")).alias(f"xx{i}{j}") for i, j in both if max(i, j) < k],
        *[F.sum(total(i) - n(i) * (F.col("total") / F.col("n"))).alias(f"xy{i}") for i in range(k)],
        *[F.count_if((n(i) > 0) & (n(j) > 0)).alias(f"both{i}{j}") for i, j in both],
        *[F.coalesce(F.sum(n(i)), F.lit(0)).alias(f"trades{i}") for i in range(k)],
        F.count_if(sum((n(i) > 0).cast("int") for i in range(k + 1)) > 1).alias("movers"),
    ).first()
    grid = lambda name, size: np.array([[row[f"{name}{i}{j}"] for j in range(size)] for i in range(size)])
    effects, errors = [None] * k, [None] * k
    if determined(grid("both", k + 1) > 0):
        inverse = np.linalg.inv(grid("xx", k).astype(float))
        effects = (inverse @ np.array([row[f"xy{i}"] for i in range(k)])).tolist()
        if row["movers"] > 1:
            errors = _clustered_errors(accounts, inverse, effects)
    t = [e / s if s else None for e, s in zip(effects, errors, strict=True)]
    rows = [
        (regime, row[f"trades{i}"], effects[i], errors[i], t[i], t[i] is not None and math.erfc(abs(t[i]) / math.sqrt(2)) < alpha)
        for i, regime in enumerate(OTHERS)
    ]
    return spark.createDataFrame(rows, "sentiment string, trades bigint, effect double, std_error double, t_stat double, significant boolean")


def _clustered_errors(accounts: DataFrame, inverse: np.ndarray, effects: list[float]) -> list[float]:
    """Roots of the diagonal of B M B, M adding up the outer products of the
    accounts' scores X'e."""
    k = len(effects)
    # The account's mean residual: its mean PnL less the effects of where it traded.
    fitted = sum(F.col(f"n{i}") * effects[i] for i in range(k))
    level = (F.col("total") - fitted) / F.col("n")
    scores = accounts.select([(F.col(f"total{i}") - F.col(f"n{i}") * (effects[i] + level)).alias(f"s{i}") for i in range(k)])
    row = scores.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"m{i}{j}") for i in range(k) for j in range(k)]).first()
    m = np.array([[row[f"m{i}{j}"] for j in range(k)] for i in range(k)])
    return np.sqrt(np.maximum(np.diag(inverse @ m @ inverse), 0)).tolist()
