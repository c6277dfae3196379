"""Learned models: win probability, trader clusters, next-day regime.

All three train with Spark (MLlib estimators or grouped counts), so training
data never leaves the executors; only fitted coefficients and centres are
small enough to sit on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.plans.dynamics import day_labels
from regimeflow.plans.prepare import TAGGED_COLUMNS

SPLIT_DATE = "2025-01-01"
CATEGORICAL = ["sentiment", "side", "direction", "weekday", "coin"]


def win_features(tagged_realized: DataFrame) -> DataFrame:
    """Distinct tagged realized rows with a known outcome, the label and the
    numeric features (hour, index value, log size)."""
    rows = tagged_realized.where(F.col("net_pnl").isNotNull()).dropDuplicates(TAGGED_COLUMNS)
    return rows.select(
        "account", "ts", "date", *CATEGORICAL,
        F.coalesce(F.col("hour").cast("double"), F.lit(0.0)).alias("hour_f"),
        F.coalesce(F.col("fg_value").cast("double"), F.lit(50.0)).alias("fg_f"),
        F.log1p(F.greatest(F.coalesce("size_usd", F.lit(0.0)), F.lit(0.0))).alias("log_size"),
        (F.col("net_pnl") > 0).alias("label"),
        (F.col("net_pnl") > 0).cast("double").alias("label_f"),
    )


def win_probability_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    hours = OneHotEncoder(inputCols=["hour_ix"], outputCols=["hour_oh"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["hour_oh", "fg_f", "log_size"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label_f", maxIter=50, regParam=0.01, elasticNetParam=0.0)
    hour_ix = StringIndexer(inputCol="hour_s", outputCol="hour_ix", handleInvalid="keep")
    return Pipeline(stages=[*indexers, hour_ix, encoder, hours, assembler, lr])


def win_probability_model(tagged_realized: DataFrame, model_path: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Train a logistic regression of ``net_pnl > 0`` on rows before the
    split date, save it, and score the rows from the split date on."""
    feats = win_features(tagged_realized).withColumn("hour_s", F.col("hour_f").cast("int").cast("string"))
    train = feats.where(F.col("date") < F.lit(split_date).cast("date"))
    test = feats.where(F.col("date") >= F.lit(split_date).cast("date"))
    model = win_probability_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    return scored.select(
        "account", "ts", "coin", "label", vector_to_array("probability")[1].alias("prob")
    )


def regime_baseline_auc(tagged_realized: DataFrame, scored: DataFrame, split_date: str = SPLIT_DATE) -> float:
    """AUC of scoring each later row with its regime's training win rate,
    the bar the model should clear."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    feats = win_features(tagged_realized)
    rates = feats.where(F.col("date") < F.lit(split_date).cast("date")).groupBy("sentiment").agg(
        F.avg("label_f").alias("rate")
    )
    base = feats.where(F.col("date") >= F.lit(split_date).cast("date")).join(rates, "sentiment", "left")
    base = base.select(F.col("label_f"), F.coalesce("rate", F.lit(0.5)).alias("raw"))
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label_f").evaluate(base)


PROFILE_FEATURES = ["log_trades", "win_rate", "mean_pnl", "pnl_std", "log_avg_size", "sharpe_proxy"]


def trader_clusters(profile: DataFrame, k: int = 4, seed: int = 3) -> DataFrame:
    """K-means clusters of accounts on standardized profile measures
    (trade count and size on a log scale)."""
    feats = profile.select(
        "account", "trades", "total_pnl", "win_rate", "avg_size",
        F.log1p("trades").alias("log_trades"),
        F.coalesce("win_rate", F.lit(0.0)).alias("_win_rate"),
        F.coalesce("mean_pnl", F.lit(0.0)).alias("mean_pnl"),
        F.coalesce("pnl_std", F.lit(0.0)).alias("pnl_std"),
        F.log1p(F.coalesce("avg_size", F.lit(0.0))).alias("log_avg_size"),
        F.coalesce("sharpe_proxy", F.lit(0.0)).alias("sharpe_proxy"),
    )
    cols = [c if c != "win_rate" else "_win_rate" for c in PROFILE_FEATURES]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    n = profile.count()
    k = max(1, min(k, n))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select("account", "cluster", "trades", "total_pnl", "win_rate", "avg_size").orderBy("cluster", "account")


def next_day_regime_model(spark: SparkSession, index: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Forecast tomorrow's regime from today's regime and index band.

    Training counts, over the earlier days, how often each (regime, 10-point
    band) state is followed by each regime; the forecast is the most
    frequent successor (the regime alone when the state was never seen,
    persistence when neither was). The last ``holdout_share`` of days is
    scored; each row carries the forecast, the actual next regime and
    whether persistence would have been right.
    """
    labels = day_labels(index).where(F.col("label").isNotNull())
    values = index.groupBy("date").agg(F.avg("fg_value").alias("fg_value"))
    days = labels.join(values, "date", "left")
    nxt = days.select(F.date_sub("date", 1).alias("date"), F.col("label").alias("next_label"))
    pairs = days.join(nxt, "date").withColumn(
        "band", F.least(F.floor(F.coalesce("fg_value", F.lit(50.0)) / 10).cast("int") * 10, F.lit(90))
    )
    # One number: the day that starts the held-out share of the series.
    cut = pairs.select(F.percentile_approx(F.unix_date("date"), 1.0 - holdout_share, 10000)).first()[0]
    if cut is None:
        return spark.createDataFrame(
            [], "date date, sentiment string, fg_value double, forecast string, actual string, correct boolean, persistence_correct boolean"
        )
    train = pairs.where(F.unix_date("date") < F.lit(cut))
    test = pairs.where(F.unix_date("date") >= F.lit(cut))
    by_state = train.groupBy("label", "band", "next_label").agg(F.count(F.lit(1)).alias("n"))
    best_state = by_state.groupBy("label", "band").agg(F.max_by("next_label", F.struct("n", "next_label")).alias("by_state"))
    by_label = train.groupBy("label", "next_label").agg(F.count(F.lit(1)).alias("n"))
    best_label = by_label.groupBy("label").agg(F.max_by("next_label", F.struct("n", "next_label")).alias("by_label"))
    scored = test.join(best_state, ["label", "band"], "left").join(best_label, "label", "left")
    forecast = F.coalesce("by_state", "by_label", "label")
    return scored.select(
        "date",
        F.col("label").alias("sentiment"),
        "fg_value",
        forecast.alias("forecast"),
        F.col("next_label").alias("actual"),
        (forecast == F.col("next_label")).alias("correct"),
        (F.col("label") == F.col("next_label")).alias("persistence_correct"),
    ).orderBy("date")
