"""Ridge regression on named feature expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

_RIDGE_PENALTY = 1e-3


def fit_predictor(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, default: float
) -> Column:
    """Fit a ridge regression of ``label_col`` on ``feature_cols`` and return its prediction expression.

    The normal equations are aggregated in one pass, and their size depends only on the number of features.
    Predictions are clipped to the range of the training labels, or are ``default`` if there are no training rows.
    """
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return lit(default if min_label is None else min_label)
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol=label_col, regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(assembled)
    weighted_sum = " + ".join(
        f"{float(weight)}D * {name}"
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return expr(
        f"greatest({min_label}D, least({max_label}D, {model.intercept}D + {weighted_sum}))"
    )
