"""December pickup demand forecast per area and hour of day.

An area's forecast is its daily rate from January to November, scaled by a December seasonal factor
from prior years and distributed over the day by the area's hourly profile. For areas with few
pickups, the profile is smoothed towards the citywide profile. Single-month spikes, caused by
events or duplicate records, are capped because they are not expected to recur.
"""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, least

from hailgrid.functions.conditions import picked_up_before
from hailgrid.functions.grid import grid_text
from hailgrid.models.evaluation import Evaluation, report
from hailgrid.operators.features import with_city_cell
from hailgrid.operators.selection import city_trips
from hailgrid.rules import AREA_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import CELL, PICKUP
from hailgrid.sources.tables import read_trips
from hailgrid.workspace import materialize

# Pseudo-count, in pickups, for smoothing an area's hourly profile towards the citywide profile.
HOURLY_PRIOR_TRIPS = 48
# Pseudo-count, in December pickups, for smoothing the seasonal factor towards 1 (no seasonality).
SEASON_PRIOR_TRIPS = 200
# Cap each month at this multiple of the other months' mean, plus a margin for small counts.
BURST_FACTOR = 3
BURST_MARGIN_TRIPS = 10

_DECEMBER_DAYS = 31


def forecast_december(
    trips: DataFrame, decimals: int = AREA_DECIMALS, rules: Rules = DEFAULT_RULES
) -> Evaluation:
    """Forecast December of ``rules.year`` from earlier trips and evaluate it against actuals.

    The baseline distributes each area's earlier daily rate uniformly over the hours.
    """
    trips_df = city_trips(
        trips.filter(picked_up_before(date(rules.year + 1, 1, 1))), rules
    )
    pickups_df = with_city_cell(trips_df, PICKUP, decimals)
    counts_df = materialize(pickups_df.groupBy("year", "month", *CELL, "hour").count())
    days_ratio = _DECEMBER_DAYS / (365 + calendar.isleap(rules.year) - _DECEMBER_DAYS)
    is_target_year = col("year") == rules.year
    is_held_out = is_target_year & (col("month") == 12)
    train_df = _with_despiked_counts(counts_df.filter(~is_held_out))
    seasonal_factor = _december_factor(train_df.filter(~is_target_year), days_ratio)

    hourly_df = _build_hourly_spine(
        train_df.filter(is_target_year), counts_df.filter(is_held_out)
    )
    city_hourly_df = hourly_df.groupBy("hour").agg(F.sum("steady").alias("city_trips"))
    city_profile_df = city_hourly_df.selectExpr(
        "hour", "city_trips / sum(city_trips) OVER () AS city_share"
    )
    hourly_share = expr(
        f"(steady + {HOURLY_PRIOR_TRIPS} * city_share) / (cell_steady + {HOURLY_PRIOR_TRIPS})"
    )
    forecast_df = hourly_df.join(broadcast(city_profile_df), "hour").select(
        grid_text(CELL, decimals).alias("cell"),
        "hour",
        "actual_count",
        (col("cell_count") * days_ratio / 24).alias("baseline_count"),
        (col("cell_steady") * days_ratio * seasonal_factor * hourly_share).alias(
            "forecast_count"
        ),
    )
    forecast_df = materialize(forecast_df)
    error_exprs = (
        f"sum(pow({name}_count - actual_count, 2))" for name in ("forecast", "baseline")
    )
    return report(
        forecast_df, "total squared error", forecast_df.selectExpr(*error_exprs)
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual December pickups per area and hour of day."""
    return forecast_december(read_trips(spark, data_dir)).predictions


def _with_despiked_counts(counts_df: DataFrame) -> DataFrame:
    """Add a ``steady`` column holding each count with single-month spikes capped."""
    other_months_total = F.sum("count").over(
        Window.partitionBy("year", *CELL, "hour")
    ) - col("count")
    upper_bound = BURST_FACTOR * other_months_total / 11 + BURST_MARGIN_TRIPS
    return counts_df.withColumn("steady", least("count", upper_bound))


def _build_hourly_spine(train_df: DataFrame, december_df: DataFrame) -> DataFrame:
    """Build 24 hourly rows per cell with pre-December pickups, with December's ``actual_count``."""
    spine_df = (
        train_df.select(*CELL)
        .distinct()
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
    )
    actuals_df = december_df.withColumnRenamed("count", "actual_count")
    combined_df = train_df.unionByName(actuals_df, allowMissingColumns=True)
    sum_exprs = (
        f"nvl(sum({name}), 0) AS {name}" for name in ("count", "steady", "actual_count")
    )
    hourly_groups = combined_df.unionByName(spine_df, allowMissingColumns=True).groupBy(
        *CELL, "hour"
    )
    cell_window = Window.partitionBy(*CELL)
    cell_totals = {
        f"cell_{name}": F.sum(name).over(cell_window) for name in ("count", "steady")
    }
    return (
        hourly_groups.agg(*map(expr, sum_exprs))
        .withColumns(cell_totals)
        .filter("cell_count > 0")
    )


def _december_factor(history_df: DataFrame, days_ratio: float) -> float:
    """Return December's daily rate relative to other months, using years with all 12 months."""
    yearly_df = history_df.groupBy("year").agg(
        count_distinct("month").alias("months"),
        expr("sum(IF(month = 12, steady, 0)) AS december"),
        expr("sum(IF(month < 12, steady, 0)) AS before"),
    )
    complete_years_df = yearly_df.filter("months = 12")
    december_total, jan_nov_total = complete_years_df.selectExpr(
        "nvl(sum(december), 0)", "nvl(sum(before), 0)"
    ).first()
    return (december_total + SEASON_PRIOR_TRIPS) / (
        jan_nov_total * days_ratio + SEASON_PRIOR_TRIPS
    )
