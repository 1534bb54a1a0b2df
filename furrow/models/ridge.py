"""Per-group ridge regression. Spark aggregates each group's normal equations, and a pandas UDF solves them in batches."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import sum_columns


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    shrinkage: float = 0.01,
) -> DataFrame:
    """Return the keys and fitted `weights` of each group with a non-null `target`. Features must not be null.

    No intercept is fitted. The penalty is `shrinkage` times each feature's sum of squares, so the fit is scale-invariant.
    """
    num_features = len(features)

    @F.pandas_udf("array<double>")
    def solve_normal_equations(sums: pd.Series) -> pd.Series:
        equations = np.stack(sums.to_numpy()).reshape(
            -1, num_features, num_features + 1
        )
        equations[~np.isfinite(equations).all(axis=(1, 2))] = 0.0
        gram = equations[:, :, :num_features] * (1 + shrinkage * np.eye(num_features))
        weights = np.linalg.pinv(gram, hermitian=True) @ equations[:, :, num_features:]
        return pd.Series(list(weights[:, :, 0]))

    product_sums = (
        F.sum(F.col(feature) * F.col(other))
        for feature in features
        for other in (*features, target)
    )
    sums_df = (
        df.where(F.col(target).isNotNull())
        .groupBy(*keys)
        .agg(F.array(*product_sums).alias("sums"))
    )
    return sums_df.select(*keys, solve_normal_equations("sums").alias("weights"))


def predict_ridge(features: Sequence[str]) -> Column:
    """Compute the prediction from a row's `weights`, or zero if its group has no weights."""
    terms = (
        F.get("weights", index) * F.col(feature)
        for index, feature in enumerate(features)
    )
    return F.coalesce(sum_columns(terms), F.lit(0.0))
