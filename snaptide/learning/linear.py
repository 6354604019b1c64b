"""Linear regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

# Just enough L2 regularization to keep the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-3


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column | None:
    """Fit ``label`` on ``features`` by least squares and return the prediction, or None if ``train_df`` is empty."""
    if train_df.isEmpty():
        return None
    assembled_df = train_df.select(
        array_to_vector(array(*features)).alias("features"), label.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled_df)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
