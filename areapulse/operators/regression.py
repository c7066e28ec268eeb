"""A linear model that is trained with MLlib and applied as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distributed floating-point sums vary slightly between runs. Rounding keeps the coefficients reproducible.
_COEFFICIENT_DIGITS = 6

# Divided by the sample count, so it regularizes a model trained on a few hours and weakens with more data.
_L2_PENALTY = 2.0


def fit_linear(
    training_df: DataFrame, feature_columns: Sequence[str], label_column: str
) -> Column:
    """Fit a ridge regression in one distributed pass and return the prediction expression, or 0 for empty input."""
    samples_df = training_df.select(
        array_to_vector(F.array(*feature_columns)).alias("features"),
        F.col(label_column).alias("label"),
    )
    num_samples = training_df.count()
    if num_samples == 0:
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_L2_PENALTY / num_samples).fit(
        samples_df
    )
    terms = [
        round(float(weight), _COEFFICIENT_DIGITS) * F.col(name)
        for name, weight in zip(
            feature_columns, model.coefficients.toArray(), strict=True
        )
    ]
    return sum(terms, F.lit(round(model.intercept, _COEFFICIENT_DIGITS)))
