"""Point-in-time forecasts that use only the data available at each issue time.

Multiple issue dates are replayed in one pass. Each revision of a value is assigned the range of issue dates for
which it was current, and values are pre-aggregated per day before being exploded across those dates.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import DAY, EPOCH, day_start, add_duration, utc_day
from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.operators.joins import union_all
from sunledger.operators.spread import DaySpread, task_key
from sunledger.plans import payloads, telemetry
from sunledger.plans.accuracy import DASHBOARD_DAYS
from sunledger.plans.forecast import (
    DEFAULT_HISTORY_DAYS,
    trailing_days_window,
    with_forecast,
)
from sunledger.plans.production import SITE_DAY, WATT_SAMPLES_PER_KWH, with_day
from sunledger.plans.weather import RADIATION, join_to_sites
from sunledger.sources.tables import FEED_ORDER


@dataclass(frozen=True)
class Arrivals:
    """The telemetry feed, stored weather and logged API responses, each with per-row arrival timestamps."""

    feed: DataFrame
    weather: DataFrame
    payloads: DataFrame


def compute_forecasts_as_of(
    issue_times: Collection[datetime],
    inputs: Arrivals,
    sites: DataFrame,
    history_days: int = DEFAULT_HISTORY_DAYS,
) -> DataFrame:
    """Forecast the next UTC day for one or more ``issue_times``, using data that arrived strictly before each."""
    days_by_time_of_day: dict[timedelta, list[date]] = {}
    for issue_time in issue_times:
        n_days, time_of_day = divmod(issue_time - EPOCH, DAY)
        days_by_time_of_day.setdefault(time_of_day, []).append(
            (EPOCH + n_days * DAY).date()
        )
    return union_all(
        _DailyIssueSchedule(days, time_of_day, history_days).forecasts(inputs, sites)
        for time_of_day, days in days_by_time_of_day.items()
    )


def score_issued_forecasts(
    issued_forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Add the error in kWh and percent and the MAE of the previous 30 days. Expects one forecast per site-day."""
    return (
        issued_forecasts.join(actuals, SITE_DAY, "left")
        .withColumn("error_kwh", F.expr("actual_kwh - forecast_kwh"))
        .withColumn("error_pct", F.expr("try_divide(100 * error_kwh, actual_kwh)"))
        .withColumn(
            "mae_30d_kwh",
            F.avg(F.abs("error_kwh")).over(trailing_days_window(DASHBOARD_DAYS, 1)),
        )
    )


@dataclass(frozen=True)
class _DailyIssueSchedule:
    """A schedule of forecasts issued on the given ``days``, all at the same offset from midnight (``clock``)."""

    days: Sequence[date]
    clock: timedelta
    history_days: int

    def forecasts(self, inputs: Arrivals, sites: DataFrame) -> DataFrame:
        stored = inputs.weather.where(F.col("variable_name") == RADIATION)
        stored = stored.withColumns(
            dict.fromkeys(["fetched_at", "landed_at"], F.col("ingested_at"))
        )
        fetched = payloads.flatten(
            payloads.decode(inputs.payloads), [RADIATION], carry=["landed_at"]
        )
        weather = stored.unionByName(fetched, allowMissingColumns=True)
        radiation = self._known_totals(
            self._in_reach(weather),
            LOCATION_COLUMNS,
            LOCATION_COLUMNS,
            payloads.FETCH_ORDER,
            "landed_at",
        )
        power = self._in_reach(
            telemetry.filter_valid_key_rows(inputs.feed, [telemetry.PV_POWER])
        )
        power = DaySpread.of(
            power, utc_day("timestamp_utc"), telemetry.DEVICE_KEY
        ).deal(power)
        power = self._known_totals(
            power, telemetry.DEVICE_KEY, ["site_id"], FEED_ORDER, "ingested_at"
        )

        join_key = [*SITE_DAY, "issue_day"]
        site_radiation = join_to_sites(radiation, sites).selectExpr(
            *join_key, "total / 1000 AS radiation_kwh_m2"
        )
        actuals = power.selectExpr(
            *join_key, f"total / {WATT_SAMPLES_PER_KWH} AS actual_kwh"
        )
        forecasts = with_forecast(
            site_radiation.join(actuals, join_key, "left"),
            self.history_days,
            ["issue_day"],
        )
        return forecasts.where("date_day = date_add(issue_day, 1)").select(
            *SITE_DAY,
            add_duration(day_start("issue_day"), self.clock).alias("issued_at"),
            "forecast_kwh",
            "n_pairs",
            "method",
        )

    def _in_reach(self, df: DataFrame) -> DataFrame:
        """Filter to the date range needed by the scheduled forecasts."""
        first_day = min(self.days)
        last_day = max(self.days)
        return telemetry.filter_measured_between(
            df, first_day, 1 - self.history_days, (last_day - first_day).days + 1
        )

    def _known_totals(
        self,
        df: DataFrame,
        series_key: Sequence[str],
        group_key: Sequence[str],
        order: Sequence[str],
        arrival_column: str,
    ) -> DataFrame:
        """Sum the values known at issue time into ``total``, per ``group_key``, ``issue_day`` and required ``date_day``."""
        first_day = min(self.days)
        last_day = max(self.days)
        sample_key = task_key(df, [*series_key, "timestamp_utc"])
        known_from = F.date_add(
            utc_day(add_duration(arrival_column, -self.clock)), 1
        ).alias("known_from")
        arrival_window = Window.partitionBy(*sample_key).orderBy("known_from")
        revisions = (
            df.groupBy(*sample_key, known_from)
            .agg(F.max(F.struct(*order, "value")).alias("newest"))
            .withColumn("value", F.max("newest").over(arrival_window)["value"])
            .withColumn(
                "known_until", F.date_sub(F.lead("known_from").over(arrival_window), 1)
            )
        )
        valid_from = F.greatest(
            "known_from", F.date_sub("date_day", 1), F.lit(first_day)
        ).alias("since")
        valid_to = F.least(
            "known_until",
            F.date_add("date_day", self.history_days - 1),
            F.lit(last_day),
        ).alias("until")
        return (
            with_day(revisions.where("value IS NOT NULL"))
            .groupBy(*group_key, "date_day", valid_from, valid_to)
            .agg(F.sum("value").alias("total"))
            .where("since <= until")
            .withColumn("issue_day", _explode_date_range("since", "until"))
            .where(F.col("issue_day").isin(self.days))
            .groupBy(*group_key, "date_day", "issue_day")
            .agg(F.sum("total").alias("total"))
        )


def _explode_date_range(start_column: str, end_column: str) -> Column:
    return F.explode(
        F.transform(
            F.sequence(F.unix_date(start_column), F.unix_date(end_column)),
            F.date_from_unix_date,
        )
    )
