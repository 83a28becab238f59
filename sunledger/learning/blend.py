"""A fleet-wide model that blends several per-site production estimates into one forecast.

Sites differ in size by orders of magnitude, and telemetry has spikes and outages. The model therefore
normalises by each site's mean production, ``scale_kwh``, and is fitted with a robust loss.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.measures import clip_at_zero

HOLDOUT_DAYS = 7

_IRLS_ITERATIONS = 4
# Residuals below this fraction of a site's mean production all get the maximum weight.
_RESIDUAL_FLOOR = 0.05


def fit_blend(examples_df: DataFrame, estimate_cols: Sequence[str]) -> PipelineModel:
    """Fit the blend weights for ``estimate_cols``, which must be in kWh like ``actual_kwh``.

    Uses iteratively reweighted least squares (IRLS) to approximate least absolute deviations. Each iteration
    is one scan. The first estimate should be the most reliable, as it provides the initial prediction.
    """
    assembler = VectorAssembler(inputCols=list(estimate_cols), outputCol="features")
    regression = LinearRegression(
        labelCol="actual_kwh", weightCol="weight", solver="normal", regParam=1e-4
    )
    scaled_df = assembler.transform(
        _normalize_by_site_scale(examples_df, [*estimate_cols, "actual_kwh"])
    )
    predictions_df = scaled_df.withColumn("prediction", F.col(estimate_cols[0]))
    for _ in range(_IRLS_ITERATIONS):
        weight_sql = (
            f"1 / greatest(abs(actual_kwh - prediction), {_RESIDUAL_FLOOR}) AS weight"
        )
        model = regression.fit(
            predictions_df.selectExpr("features", "actual_kwh", weight_sql)
        )
        predictions_df = model.transform(scaled_df)
    return PipelineModel([assembler, model])


def apply_blend(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Replace the estimate columns with the model's ``forecast_kwh``, clipped at zero."""
    estimate_cols = model.stages[0].getInputCols()
    predictions_df = model.transform(
        _normalize_by_site_scale(examples_df, estimate_cols)
    )
    return predictions_df.withColumn(
        "forecast_kwh", clip_at_zero(F.expr("prediction * scale_kwh"))
    ).drop(*estimate_cols, "features", "prediction")


def _normalize_by_site_scale(
    examples_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return examples_df.withColumns(
        {name: F.col(name) / F.col("scale_kwh") for name in columns}
    )
