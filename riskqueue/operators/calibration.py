"""Calibrate risk scores into probabilities.

Models trained on rebalanced classes rank well but overestimate the risk. Isotonic regression
corrects this bias while preserving the ranking.
"""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from riskqueue.functions.literals import sql_array, sql_double
from riskqueue.functions.predicates import is_labelled

MAX_CALIBRATION_STEPS = 100_000


def calibrate(scores: DataFrame) -> DataFrame:
    """Add `calibrated_score`, the default rate of the isotonic step for each valid `risk_score`.

    The steps are fitted on the labelled rows; if there are none, the result is null. A score
    between two steps maps to the lower one, whereas MLlib's own prediction would interpolate.
    """
    labelled = scores.filter(is_labelled())
    if labelled.isEmpty():
        return scores.withColumn("calibrated_score", lit(None).cast("double"))
    boundaries, rates = fit_isotonic_steps(labelled)
    bucketizer = Bucketizer(
        splits=[-np.inf, *boundaries, np.inf], inputCol="risk_score", outputCol="_step"
    )
    rates_sql = sql_array(map(sql_double, (rates[0], *rates)))
    return bucketizer.transform(scores).selectExpr(
        *scores.columns, f"{rates_sql}[int(_step)] AS calibrated_score"
    )


def fit_isotonic_steps(labelled: DataFrame) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression and return each step's lower score boundary and default rate.

    Tied scores are aggregated first, and MLlib pools each score range in its own task. Step rates
    must be distinct fractions, so few steps remain even with billions of rows.
    """
    points = labelled.groupBy("risk_score").agg(
        avg("label").alias("label"), count("*").alias("n_accounts")
    )
    model = IsotonicRegression(featuresCol="risk_score", weightCol="n_accounts").fit(
        points
    )
    boundaries = model.boundaries.toArray()
    rates = model.predictions.toArray()
    is_step_start = np.diff(rates, prepend=-1) > 0
    if is_step_start.sum() > MAX_CALIBRATION_STEPS:
        raise ValueError(f"Expected at most {MAX_CALIBRATION_STEPS} calibration steps")
    return (
        boundaries[is_step_start].tolist(),
        np.clip(rates[is_step_start], 0, 1).tolist(),
    )
