"""Linear and logistic regression with per-group effects, such as per seller or state.

MLlib fits the small set of numeric features. There can be millions of groups, so their effects are
kept in DataFrames. Each effect is the group's mean residual, shrunk towards 0 for small groups.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, zeroifnull

from shopstrata.operators.joins import lookup

_RIDGE_PENALTY = 1e-3


def sigmoid(margin: Column) -> Column:
    """Convert a logistic model's margin to a probability."""
    return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class RegressionModel:
    """A fitted model: ``weights`` for the named ``terms``, and a table of ``effects`` per group column."""

    intercept: float
    terms: Mapping[str, Column] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the linear predictor as a non-null ``margin`` column. Unseen groups get an effect of 0."""
        margin = sum(
            (self.terms[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        df = df.withColumn("margin", margin)
        for group_col, effects in self.effects.items():
            df = lookup(df, effects, group_col, "left")
            df = df.withColumn("margin", col("margin") + zeroifnull("effect")).drop(
                "effect"
            )
        return df


def fit_regression(
    train_df: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    logistic: bool = False,
    shrinkage: float = 10.0,
) -> RegressionModel:
    """Fit a model on rows with a non-null ``label``. Materialize ``train_df`` first, as it is scanned repeatedly.

    Null features are imputed with 0, and each feature gets a missing-value indicator. Returns an
    intercept-only model if the labels are constant or there are none.
    """
    terms = {
        name: zeroifnull(feature.cast("double")) for name, feature in features.items()
    }
    terms |= {
        f"{name}_missing": feature.isNull().cast("double")
        for name, feature in features.items()
    }
    labelled_df = train_df.withColumn("label", label.cast("double")).dropna(
        subset="label"
    )
    row_count, label_sum, has_variance = labelled_df.agg(
        count("*"), F.sum("label"), F.min("label") < F.max("label")
    ).first()
    if not has_variance:
        label_sum = label_sum or 0.0
        return RegressionModel(
            math.log((label_sum + 1) / (row_count - label_sum + 1))
            if logistic
            else label_sum / max(row_count, 1)
        )

    estimator = (
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
        if logistic
        else LinearRegression(regParam=_RIDGE_PENALTY)
    )
    mllib_model = estimator.fit(
        labelled_df.select(
            "label", array_to_vector(array(*terms.values())).alias("features")
        )
    )
    model = RegressionModel(
        mllib_model.intercept,
        terms,
        dict(zip(terms, mllib_model.coefficients.toArray().tolist())),
    )

    # Take one Newton step per group column, each on the residuals of the previous steps.
    prediction = sigmoid(col("margin")) if logistic else col("margin")
    hessian = prediction * (1 - prediction) if logistic else lit(1.0)
    effect = (F.sum(col("label") - prediction) / (F.sum(hessian) + shrinkage)).alias(
        "effect"
    )
    for group_col in group_cols:
        effects = model.with_margin(labelled_df).groupBy(group_col).agg(effect)
        model = replace(model, effects={**model.effects, group_col: effects})
    return model
