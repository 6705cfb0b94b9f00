"""Ordinary least squares with two predictors, fitted per group in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# When 1 - corr ** 2 falls below this, the two predictors are collinear at double precision.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_two_predictor_ols(
    df: DataFrame, keys: Sequence[str], x1_col: str, x2_col: str, target_col: str
) -> DataFrame:
    """Fit ``target = intercept + first_slope * x1 + second_slope * x2`` per group, with the row count in ``rows``.

    A predictor that is constant within a group gets slope 0. If the predictors are collinear, there is no
    unique solution and the coefficients and ``r_squared`` are null. ``r_squared`` is also null if the target
    is constant. The fit needs only means and covariances, which support partial aggregation.
    """

    def covariance(left: str, right: str) -> Column:
        both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
        return F.when(both_vary, F.covar_pop(left, right)).otherwise(0.0)

    moments = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        *(
            F.avg(column).alias(f"mean_{name}")
            for name, column in zip("aby", (x1_col, x2_col, target_col), strict=True)
        ),
        # A constant predictor has zero covariance with everything, so any placeholder variance gives it slope 0.
        F.coalesce(F.nullif(covariance(x1_col, x1_col), F.lit(0.0)), F.lit(1.0)).alias(
            "aa"
        ),
        F.coalesce(F.nullif(covariance(x2_col, x2_col), F.lit(0.0)), F.lit(1.0)).alias(
            "bb"
        ),
        covariance(x1_col, x2_col).alias("ab"),
        covariance(x1_col, target_col).alias("ay"),
        covariance(x2_col, target_col).alias("by"),
        covariance(target_col, target_col).alias("yy"),
    )
    aa, bb, ab, ay, by = (F.col(name) for name in ("aa", "bb", "ab", "ay", "by"))
    determinant = F.when(
        aa * bb - ab * ab > _COLLINEARITY_TOLERANCE * aa * bb, aa * bb - ab * ab
    )
    first_slope = (ay * bb - by * ab) / determinant
    second_slope = (by * aa - ay * ab) / determinant
    return moments.select(
        *keys,
        "rows",
        (
            F.col("mean_y")
            - first_slope * F.col("mean_a")
            - second_slope * F.col("mean_b")
        ).alias("intercept"),
        first_slope.alias("first_slope"),
        second_slope.alias("second_slope"),
        F.try_divide(first_slope * ay + second_slope * by, "yy").alias("r_squared"),
    )
