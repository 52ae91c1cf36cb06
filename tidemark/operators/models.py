"""Models learned from the synced tables."""

from __future__ import annotations

import sys

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.payments import latest_event
from tidemark.session import ship_by_value


def daily_counts(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows per log and day, with days between the first and last day filled with zero."""
    parts = []
    for name, df in logs.items():
        counts = (df.where(F.col("created_at").isNotNull())
                  .groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("rows")))
        span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
        days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
        parts.append(days.join(counts, "day", "left").select(
            F.lit(name).alias("table_name"), "day",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


VOLUME_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("anomaly", T.StringType()),
])


def _fit_volume(frame):
    """Least squares of daily volume on weekday and linear trend; robust z of residuals."""
    import numpy as np
    import pandas as pd

    frame = frame.sort_values("day").reset_index(drop=True)
    days = pd.to_datetime(frame["day"])
    t = (days - days.min()).dt.days.to_numpy(dtype=float)
    weekday = days.dt.weekday.to_numpy()
    design = np.column_stack([np.ones(len(t)), t / max(t.max(), 1.0)] +
                             [(weekday == d).astype(float) for d in range(1, 7)])
    y = frame["rows"].to_numpy(dtype=float)
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    expected = design @ coef
    residual = y - expected
    mad = np.median(np.abs(residual - np.median(residual))) * 1.4826
    scale = mad if mad > 0 else (residual.std() if residual.std() > 0 else 1.0)
    z = residual / scale
    anomaly = np.where(z > 4, "high", np.where(z < -4, "low", None))
    return pd.DataFrame({"table_name": frame["table_name"], "day": frame["day"],
                         "rows": frame["rows"].astype("int64"), "expected": expected,
                         "z_score": z, "anomaly": anomaly})


def volume_anomalies(logs: dict[str, DataFrame]) -> DataFrame:
    """Daily volume per log against its weekday-and-trend model, flagging outliers.

    The logs are first reduced to one row per log and day by Spark; each
    log's series (a few hundred rows a year) is then fitted in its own task.
    """
    return daily_counts(logs).groupBy("table_name").applyInPandas(_fit_volume, VOLUME_SCHEMA)


def payment_features(payments: DataFrame, payment_log: DataFrame) -> DataFrame:
    """One row per payment: features and ``label`` (ends failed; null without a dated gateway event)."""
    last = latest_event(payment_log).select("payment_id", "event")
    return (payments.join(last, payments["id"] == last["payment_id"], "left")
            .select("id",
                    F.coalesce(F.col("method"), F.lit("unknown")).alias("method"),
                    F.col("amount").cast("double").alias("amount"),
                    F.hour("created_at").cast("double").alias("hour"),
                    F.dayofweek("created_at").cast("double").alias("weekday"),
                    (F.col("event") == "failed").cast("double").alias("label")))


def _currency_by_payment(payment_log: DataFrame) -> DataFrame:
    currency = F.upper(F.regexp_replace(F.col("currency"), r"^\s+|\s+$", ""))
    return payment_log.groupBy("payment_id").agg(F.max(currency).alias("currency"))


def train_failure_model(payments: DataFrame, payment_log: DataFrame, test_share: float = 0.2,
                        seed: int = 7):
    """Fit a logistic regression for "ends failed"; returns (model, predictions, AUC).

    Payments are split into training and held-out sets by a hash of their id,
    so the split is repeatable and independent of partitioning.  Every payment with a
    gateway event is scored; ``held_out`` marks those the model has not seen, and the AUC is theirs.
    """
    data = (payment_features(payments, payment_log)
            .join(_currency_by_payment(payment_log), F.col("id") == F.col("payment_id"))
            .drop("payment_id")
            .withColumn("currency", F.coalesce("currency", F.lit("unknown"))))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1000)) / 1000.0
    data = data.withColumn("held_out", bucket < test_share)
    train = data.where(~F.col("held_out") & F.col("label").isNotNull())
    stages = [
        StringIndexer(inputCols=["method", "currency"], outputCols=["method_i", "currency_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["method_i", "currency_i"], outputCols=["method_v", "currency_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["method_v", "currency_v", "amount", "hour", "weekday"],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    features = PipelineModel(stages=model.stages[:-1]).transform(data)
    classifier = model.stages[-1]
    # Score with the fitted coefficients as column expressions (JVM-side, no model object
    # shipped to the executors).
    weights = F.array(*[F.lit(float(w)) for w in classifier.coefficients.toArray()])
    margin = F.aggregate(F.zip_with(vector_to_array(F.col("features")), weights,
                                    lambda x, w: x * w),
                         F.lit(float(classifier.intercept)), lambda acc, v: acc + v)
    scored = features.select(
        "id", "method", "currency", "amount", "label", "held_out",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("p_failed")).withColumn(
        "prediction", (F.col("p_failed") >= 0.5).cast("double"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_failed").evaluate(
        scored.where("held_out AND label IS NOT NULL"))
    return model, scored, auc


ship_by_value(sys.modules[__name__])
