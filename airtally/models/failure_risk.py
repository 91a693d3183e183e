"""Predict the failure rate by province, hour of day and fee."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import checkpoint_to_shared_storage
from airtally.functions.clock import HOUR, timestamp_ntz_literal, slot_number

_FACTORS = ("province", "hour_of_day", "fee")

# Clip predicted probabilities so they are never exactly 0 or 1.
_MIN_RISK = 1e-6


def predict_failure_risk(notices: DataFrame, train_before: datetime) -> DataFrame:
    """Train on notices that start before ``train_before`` and score later feature combinations.

    Returns each later combination's ``total`` and ``failed`` notice counts and predicted ``risk``.
    A logistic regression is fitted to count-weighted combinations, so notices are read only once.
    Duplicate notices are counted each time, consistent with the failure metrics.
    """
    outcome_counts = checkpoint_to_shared_storage(
        notices.filter(F.isnotnull("started_at") & F.isnotnull("fee"))
        .withColumn(
            "hour_of_day", (slot_number(F.col("started_at"), HOUR) % 24).cast("int")
        )
        .withColumn(
            "training", F.col("started_at") < timestamp_ntz_literal(train_before)
        )
        .groupBy("training", *_FACTORS, (~F.col("success")).cast("int").alias("label"))
        .agg(F.count("*").alias("notices"))
    )
    holdout = (
        outcome_counts.filter(~F.col("training"))
        .groupBy(*_FACTORS)
        .agg(
            F.sum("notices").alias("total"),
            F.sum(F.col("notices") * F.col("label")).alias("failed"),
        )
    )
    scored = _score(holdout, outcome_counts.filter("training"))
    clipped_risk = F.least(F.greatest("risk", F.lit(_MIN_RISK)), F.lit(1 - _MIN_RISK))
    return scored.select(*holdout.columns, clipped_risk.alias("risk"))


def _score(holdout: DataFrame, training: DataFrame) -> DataFrame:
    label_counts = dict(training.groupBy("label").sum("notices").collect())
    n_failed = label_counts.get(1, 0)
    n_notices = sum(label_counts.values())
    if n_failed in (0, n_notices):
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        return holdout.withColumn("risk", F.lit((n_failed + 1) / (n_notices + 2)))
    model = _build_pipeline(n_notices).fit(training.withColumns(_fee_features()))
    scored = model.transform(holdout.withColumns(_fee_features()))
    return scored.withColumn("risk", vector_to_array("probability")[1])


def _fee_features() -> dict[str, Column]:
    """Build features that vary smoothly with the fee, so unseen fees score like similar ones."""
    log_fee = F.log1p(F.abs("fee"))
    return {
        "is_free": (F.col("fee") == 0).cast("double"),
        "size": log_fee,
        "size_squared": log_fee**2,
    }


def _build_pipeline(n_notices: int) -> Pipeline:
    """Build the feature encoding and logistic regression pipeline.

    Regularisation weakens as the training set grows, and leaves unseen provinces at the average.
    """
    index_cols = ["province_index", "hour_index"]
    one_hot_cols = ["province_flags", "hour_flags"]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=["province", "hour_of_day"],
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *_fee_features()], outputCol="features"
            ),
            LogisticRegression(weightCol="notices", regParam=30 / n_notices, tol=1e-5),
        ]
    )
