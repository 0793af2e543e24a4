"""Predict the cancellation risk of new orders from the order change log."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    exp,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    min_by,
    pmod,
    stddev_pop,
    when,
)

from rowtide.functions.times import DAY_MS, HOUR_MS
from rowtide.model import CREATE
from rowtide.sources.files import HadoopPath

CANCELLED = "CANCELLED"
NIGHT_END_MS = 6 * HOUR_MS
# L2 regularization strength, in examples. Prevents rare flags from dominating a small sample.
PRIOR_EXAMPLES = 5
# Flags are scaled down so that they are regularized more strongly than the amount.
FLAG_SCALE = 0.5


@dataclass(frozen=True)
class RiskModel:
    """Logistic model: cancellation log odds are ``intercept`` plus the weighted sum of features."""

    weights: Sequence[float]
    intercept: float

    def save(self, path: str) -> None:
        HadoopPath(SparkSession.active(), path).create_text(json.dumps(asdict(self)))


def build_training_examples(order_log: DataFrame) -> DataFrame:
    """Return each order as first created, labelled ``cancelled`` if any change has that status."""
    create_lsn = when(col("op") == CREATE, col("lsn"))
    feature_cols = ("ts_ms", "customer_id", "total_amount")
    examples = order_log.groupBy("id").agg(
        *(min_by(name, create_lsn).alias(name) for name in feature_cols),
        bool_or(col("status").eqNullSafe(CANCELLED)).alias("cancelled"),
    )
    return examples.where(isnotnull("ts_ms"))


def train(examples: DataFrame) -> RiskModel:
    """Fit a logistic regression to all examples. The model can be saved for later scoring.

    Weights are rounded because floating-point summation order across tasks affects their low bits.
    """
    log_amount, *flags = _build_features()
    count, stddev = examples.agg(F.count("*"), stddev_pop(log_amount)).first()
    scales = [1 / (_round_coefficient(stddev or 0) or 1), *[FLAG_SCALE] * len(flags)]
    scaled_features = array(
        [feature * scale for feature, scale in zip([log_amount, *flags], scales)]
    )
    # Low-weight pseudo-examples of both classes keep the fit defined on single-class or empty data.
    pseudo_examples = examples.sparkSession.sql(
        "VALUES (true, 1e-3), (false, 1e-3) AS trace (cancelled, weight)"
    ).withColumn("x", array_repeat(lit(0.0), len(scales)))
    training_data = pseudo_examples.union(
        examples.select("cancelled", lit(1.0), scaled_features)
    ).withColumns(
        {"features": array_to_vector("x"), "label": col("cancelled").cast("double")}
    )
    reg_param = PRIOR_EXAMPLES / max(count, 1)
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    )
    model = estimator.fit(training_data)
    weights = [
        _round_coefficient(weight * scale)
        for weight, scale in zip(model.coefficients, scales)
    ]
    return RiskModel(weights, _round_coefficient(model.intercept))


def load(path: str) -> RiskModel:
    """Load a saved model from ``path``."""
    return RiskModel(**json.loads(HadoopPath(SparkSession.active(), path).read_text()))


def score(orders: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk``, the cancellation probability, to batch or streaming order create events."""
    terms = (
        feature * weight for feature, weight in zip(_build_features(), model.weights)
    )
    return orders.withColumn("risk", 1 / (1 + exp(-sum(terms, lit(model.intercept)))))


def _build_features() -> list[Column]:
    """Return the log amount and flags for a null amount, a null customer and a night-time order."""
    log_amount = log1p(greatest(col("total_amount").cast("double"), lit(0.0)))
    is_night = pmod("ts_ms", lit(DAY_MS)) < NIGHT_END_MS
    flags = (isnull("total_amount"), isnull("customer_id"), is_night)
    return [log_amount, *(flag.cast("double") for flag in flags)]


def _round_coefficient(value: float) -> float:
    return float(f"{round(value, 9):.6g}")
