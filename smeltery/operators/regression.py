"""Linear models that are trained by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit


def fit_linear(
    estimator: Estimator, training_df: DataFrame, features: Sequence[Column]
) -> Column:
    """Fit a linear or logistic regression, and return its intercept plus the weighted features.

    Unlike ``model.transform``, the expression runs in generated code and ships no model to the executors.
    """
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(array(*features)))
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features, strict=True)
    )
    return sum(terms, lit(model.intercept))
