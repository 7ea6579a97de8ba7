"""Predictive models of request closing and intake, trained and scored with Spark ML.

The closing models are gradient-boosted trees over a few categorical and calendar
features.  Categorical ids are indexed (unseen values get their own index), so
the trees split on them as categories.  Training, scoring and evaluation all run
as distributed Spark jobs; only the fitted model and a handful of metrics reach
the driver.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import upper_or_unknown
from starforge.operators.arith import hours_between, wall_clock_instant
from starforge.session import materialize


def _calendar(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumns({
        "hour": F.hour(ts).cast("double"),
        "weekday": F.weekday(ts).cast("double"),
        "month": F.month(ts).cast("double"),
    })


def _fit(train: DataFrame, categorical: list[str], numeric: list[str], trees) -> PipelineModel:
    """Fit ``trees`` to the rows of ``train``.

    Training passes over its input many times.  Rows that are equal in every feature and in the label
    therefore count as one row with their number as its weight.  The trees are the same, save where rounding
    decides between equally good splits.
    """
    indexed = [c + "_ix" for c in categorical]
    indexer = StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep").fit(train)
    label = trees.getLabelCol()
    rows = indexer.transform(train).select(*indexed, *numeric, label)
    weighted = materialize(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    assembler = VectorAssembler(inputCols=indexed + numeric, outputCol="features")
    # enough split bins for every category, one for unseen ones included
    bins = max(256, *(len(labels) + 2 for labels in indexer.labelsArray))
    if weighted.count() < bins:
        # the number of training rows limits the bins, which must hold every category
        weighted = materialize(rows.withColumn("weight", F.lit(1.0)))
    model = trees.copy({trees.maxBins: bins, trees.weightCol: "weight"}).fit(assembler.transform(weighted))
    return PipelineModel(stages=[indexer, assembler, model])


@dataclass
class ModelRun:
    predictions: DataFrame
    model: PipelineModel
    metrics: dict


def closure_time_model(fact: DataFrame, split: dt.datetime = dt.datetime(2024, 1, 1),
                       end: dt.datetime = dt.datetime(2025, 1, 1), model_path: str | None = None) -> ModelRun:
    """Predict hours to close from complaint type, borough and filing hour, weekday, month.

    Rows with a creation time and a closing time not before it are used; the
    target is ``ln(1 + hours)``.  The model trains on requests created before
    ``split`` and scores those created in ``[split, end)``.  Metrics compare the
    mean absolute error in log space with always predicting the training median.
    """
    rows = fact.where(
        F.col("created_date").isNotNull() & F.col("closed_date").isNotNull()
        & (F.col("closed_date") >= F.col("created_date"))
    ).select(
        "request_id", "created_date",
        F.coalesce(F.col("complaint_type_id"), F.lit(-1)).cast("string").alias("complaint_type"),
        F.coalesce(F.col("borough_id"), F.lit(-1)).cast("string").alias("borough"),
        F.log1p(hours_between("created_date", "closed_date")).alias("label"),
    )
    rows = _calendar(rows, "created_date")
    lo, hi = F.lit(split).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    train = rows.where(F.col("created_date") < lo)
    test = rows.where((F.col("created_date") >= lo) & (F.col("created_date") < hi))
    gbt = GBTRegressor(labelCol="label", featuresCol="features", maxDepth=5, maxIter=40, lossType="absolute",
                       stepSize=0.2, seed=17)
    model = _fit(train, ["complaint_type", "borough"], ["hour", "weekday", "month"], gbt)
    scored = model.transform(test)
    median = train.approxQuantile("label", [0.5], 0.0001)[0]
    err = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("scored"),
    ).first()
    metrics = {"mae_log": err["mae"], "baseline_mae_log": err["baseline_mae"], "scored_rows": err["scored"],
               "train_median_log": median}
    if model_path:
        model.write().save(model_path)
        fact.sparkSession.createDataFrame([(json.dumps(metrics),)], "value string") \
            .coalesce(1).write.mode("error").text(model_path + "-metrics")
    preds = scored.select("request_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_hours"))
    return ModelRun(preds, model, metrics)


def closure_within_week_classifier(kept: DataFrame, horizon_days: int = 7, test_share: float = 0.2,
                                   model_path: str | None = None) -> ModelRun:
    """Predict whether a request will be closed within ``horizon_days`` of filing.

    Labels come from cleaned staging rows: closed within the horizon (1), or not
    (0).  Requests filed less than ``horizon_days`` before the newest filing and
    still open are left out, as their outcome is not known yet.  The newest
    ``test_share`` of filings is held out; metrics give the held-out area under
    the ROC curve.  Returns ``src_order, created_date, actual, probability,
    predicted`` for the held-out requests.
    """
    # cleaning costs far more than any later step, and each of those reads its rows anew
    kept = materialize(kept.select(
        "src_order", "created_date", "closed_date", "complaint_type", "borough",
        upper_or_unknown("agency").alias("agency"), upper_or_unknown("open_data_channel_type").alias("channel")))
    newest = kept.agg(F.max("created_date")).first()[0]
    horizon = horizon_days * 24.0
    hours = hours_between("created_date", "closed_date")
    closed_ok = F.col("closed_date").isNotNull() & (F.col("closed_date") >= F.col("created_date"))
    known = closed_ok | (F.col("created_date") < F.lit(newest - dt.timedelta(days=horizon_days)))
    rows = kept.where(known).select(
        "src_order", "created_date", "complaint_type", "borough", "agency", "channel",
        F.when(closed_ok & (hours <= horizon), 1.0).otherwise(0.0).alias("label"),
    )
    rows = _calendar(rows, "created_date")
    t = F.unix_micros(wall_clock_instant("created_date"))
    cut_value = rows.select(t.alias("t")).approxQuantile("t", [1 - test_share], 0.001)[0]
    train, test = rows.where(t < cut_value), rows.where(t >= cut_value)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=20, seed=17)
    model = _fit(train, ["complaint_type", "borough", "agency", "channel"], ["hour", "weekday", "month"], gbt)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    base_rate = train.agg(F.avg("label")).first()[0]
    metrics = {"test_auc": auc, "train_positive_rate": base_rate}
    if model_path:
        model.write().save(model_path)
    preds = scored.select(
        "src_order", "created_date", F.col("label").cast("int").alias("actual"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )
    return ModelRun(preds, model, metrics)


def daily_intake(fact: DataFrame, dim_borough: DataFrame, end: dt.date) -> DataFrame:
    """``borough_name, day, intake`` of every borough and day from the first request to before ``end``,
    0 where nothing was filed."""
    counts = fact.where("created_date IS NOT NULL").groupBy("borough_id", F.to_date("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n")).join(dim_borough, "borough_id").groupBy("borough_name", "day").agg(F.sum("n").alias("n"))
    first = fact.agg(F.min(F.to_date("created_date"))).first()[0] or end
    days = F.sequence(F.lit(min(first, end - dt.timedelta(days=1))), F.lit(end - dt.timedelta(days=1)))
    grid = dim_borough.select("borough_name").distinct().withColumn("day", F.explode(days))
    return grid.join(counts, ["borough_name", "day"], "left").select("borough_name", "day", F.coalesce("n", F.lit(0)).alias("intake"))


def intake_forecast(fact: DataFrame, dim_borough: DataFrame, start: dt.date = dt.date(2024, 10, 1),
                    end: dt.date = dt.date(2025, 1, 1), model_path: str | None = None) -> ModelRun:
    """``day, borough_name, expected_requests`` for every borough and day in ``[start, end)``.

    A Poisson regression on borough, weekday, month and a flattening trend learns from the days before
    ``start``.  Metrics compare its mean squared error with expecting the intake of 364 days earlier.
    """
    spark = fact.sparkSession
    rows = materialize(daily_intake(fact, dim_borough, end))
    origin = F.lit(rows.agg(F.min("day")).first()[0] or start)
    rows = rows.select("borough_name", "day", F.col("intake").cast("double").alias("label"), F.weekday("day").alias("weekday"),
                       F.month("day").alias("month"), F.log1p(F.datediff("day", origin) / 365).alias("trend"))
    kinds = ["borough_name", "weekday", "month"]
    model = Pipeline(stages=[
        StringIndexer(inputCols=kinds, outputCols=[c + "_ix" for c in kinds], handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_ix" for c in kinds], outputCols=[c + "_at" for c in kinds]),
        VectorAssembler(inputCols=[*(c + "_at" for c in kinds), "trend"], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", regParam=0.001),
    ]).fit(rows.where(F.col("day") < F.lit(start)))
    coming = model.transform(rows.where(F.col("day") >= F.lit(start)))
    earlier = rows.select("borough_name", F.date_add("day", 364).alias("day"), F.col("label").alias("year_ago"))
    error = lambda guess: F.avg((F.col(guess) - F.col("label")) ** 2)
    metrics = coming.join(earlier, ["borough_name", "day"]).agg(
        error("prediction").alias("mse"), error("year_ago").alias("baseline_mse")).first().asDict()
    if model_path:
        model.write().save(model_path)
        spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(model_path + "-metrics")
    return ModelRun(coming.select("day", "borough_name", F.col("prediction").alias("expected_requests")), model, metrics)
