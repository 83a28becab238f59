"""Numeric column helpers shared by the production and accuracy metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point comparisons.
EPSILON = 1e-9
# Minimum absolute forecast error, in kWh, for the dashboard's orange and red bands.
ORANGE_THRESHOLD_KWH = 1.0
RED_THRESHOLD_KWH = 2.0


def error_band(error_kwh: Column | str) -> Column:
    """Map the absolute forecast error to a dashboard colour, or null if the error is null."""
    abs_error = F.abs(error_kwh)
    return (
        F.when(abs_error >= RED_THRESHOLD_KWH, "red")
        .when(abs_error >= ORANGE_THRESHOLD_KWH, "orange")
        .when(abs_error.isNotNull(), "green")
    )


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def null_column_names(columns: Sequence[str]) -> Column:
    """Return the sorted, comma-separated names of each row's null columns, or null if there are none."""
    names = [F.when(F.isnull(name), name) for name in sorted(columns)]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
