"""A daily production model trained on the whole fleet."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.learning.blend import HOLDOUT_DAYS, fit_blend, apply_blend
from sunledger.plans.production import SITE_DAY
from sunledger.session import cached
from sunledger.sources.tables import LEARNED_FORECAST
from sunledger.sources.warehouse import Warehouse

MIN_TRAINING_DAYS = 7
# Days below this radiation, in kWh/m², give unreliable estimates of yield per unit of radiation.
_MIN_INFORMATIVE_RADIATION = 0.2

_ESTIMATES = {
    "proportional": "typical_yield * radiation_kwh_m2",
    # A full battery curtails production on bright days.
    "saturating": "least(typical_yield * radiation_kwh_m2, good_day_kwh)",
    "typical": "typical_kwh",
    # Daily radiation is underestimated when hours are missing.
    "unseen_hours": "typical_kwh * greatest(24 - n_hours, 0) / 24",
}


def build_daily_examples(site_days_df: DataFrame, today: date | None) -> DataFrame:
    """Build daily examples for sites with enough history. Site statistics use only training days to avoid leakage."""
    is_training = F.col("date_day") < F.date_sub(F.lit(today), HOLDOUT_DAYS)
    training_kwh = F.when(is_training, F.col("actual_kwh"))
    training_radiation = F.when(training_kwh.isNotNull(), F.col("radiation_kwh_m2"))
    site_stats = {
        "n_training_days": F.count(training_kwh),
        "scale_kwh": F.avg(training_kwh),
        "mean_radiation": F.avg(training_radiation),
        "typical_kwh": F.median(training_kwh),
        "good_day_kwh": F.percentile(training_kwh, 0.8),
        "typical_yield": F.median(
            F.when(
                training_radiation > _MIN_INFORMATIVE_RADIATION,
                training_kwh / training_radiation,
            )
        ),
    }
    return (
        site_days_df.withColumns(
            {
                name: agg_expr.over(Window.partitionBy("site_id"))
                for name, agg_expr in site_stats.items()
            }
        )
        .where(
            f"n_training_days >= {MIN_TRAINING_DAYS} AND scale_kwh > 0 AND mean_radiation > 0"
        )
        .withColumn(
            "typical_yield",
            F.expr("coalesce(typical_yield, scale_kwh / mean_radiation)"),
        )
        .withColumns(
            {name: F.expr(estimate_sql) for name, estimate_sql in _ESTIMATES.items()}
        )
        .select(
            *SITE_DAY,
            "actual_kwh",
            "scale_kwh",
            is_training.alias("is_training"),
            *_ESTIMATES,
        )
    )


def train_and_forecast(
    warehouse: Warehouse, site_days_df: DataFrame, today: date | None, model_path: str
) -> DataFrame:
    """Train on data before the holdout week, save the model, and upsert its forecasts from that week onwards.

    Forecasts use the reloaded model, so the stored results match the model that a later run would load.
    """
    table = warehouse.table(LEARNED_FORECAST)
    with cached(build_daily_examples(site_days_df, today)) as examples_df:
        if not examples_df.isEmpty():
            fit_blend(
                examples_df.where("is_training AND actual_kwh IS NOT NULL"),
                list(_ESTIMATES),
            ).save(model_path)
            table.upsert(
                apply_blend(
                    PipelineModel.load(model_path), examples_df.where("NOT is_training")
                )
            )
    return table.read()
