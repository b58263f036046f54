"""Fit a generalised linear model and return its prediction as a column expression."""

from collections.abc import Mapping
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scratch import materialize

# One pseudo-observation per label, with all features 0, lets the model fit any input, including
# single-class or empty training data.
PRIOR_LABELS = (0.0, 1.0)

# Keeps the fit stable under collinearity or perfect separation.
RIDGE_PENALTY = 0.01

# Keeps predictions finite for features far outside the training range.
MAX_LINEAR_TERM = 30.0


def fit_glm(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: Literal["binomial", "poisson"],
    exposure: Column | None = None,
) -> Column:
    """Fit a GLM and return the predicted mean as a column expression over the features.

    The Poisson mean is assumed proportional to ``exposure``. Fitting uses iteratively reweighted
    least squares (IRLS), which needs only a few passes over the training data.
    """
    offset = F.lit(0.0) if exposure is None else F.log(exposure)
    training_df = df.select(
        F.array(*(feature.cast("double") for feature in features.values())).alias(
            "features"
        ),
        label.cast("double").alias("label"),
        offset.alias("offset"),
    )
    prior_df = df.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)),
        F.explode(F.lit(list(PRIOR_LABELS))),
        F.lit(0.0),
    )
    training_df = materialize(training_df.union(prior_df), "examples")
    regression = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=RIDGE_PENALTY, tol=1e-3
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    terms = (
        feature * float(coef)
        for feature, coef in zip(features.values(), model.coefficients)
    )
    linear_predictor = (
        F.least(sum(terms, F.lit(model.intercept)), F.lit(MAX_LINEAR_TERM)) + offset
    )
    return (
        1 / (1 + F.exp(-linear_predictor))
        if family == "binomial"
        else F.exp(linear_predictor)
    )


def decayed_sum(
    amount: Column | str, age_days: Column, half_life_days: float
) -> Column:
    """Return the exponentially decayed sum of ``amount`` over rows with ``age_days`` > 0."""
    weighted = F.pow(F.lit(0.5), age_days / half_life_days) * F.coalesce(
        amount, F.lit(0)
    )
    return F.sum(F.when(age_days > 0, weighted).otherwise(0.0))
