"""Weekly event count forecasts per city."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.plans.cities import weekly_events_per_city
from showledger.storage.scratch import materialize_with_metrics
from showledger.warehouse import Warehouse

FORECAST_FROM = date(2024, 2, 4)

_WEEKS_BACK = 8
_WEEKS_AHEAD = 4
# Parameter grid: exponential decay factors for weighting earlier weeks, and weekly growth rates.
_DECAYS = (1.0, 0.9, 0.8, 0.7, 0.5)
_GROWTHS = (-0.04, -0.02, -0.01, 0.0, 0.01, 0.02, 0.04)


def city_weekly_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_week: date = FORECAST_FROM,
) -> DataFrame:
    """Forecast each city's weekly event count four weeks ahead, alongside a simple baseline and the actuals."""
    return forecast_weeks(
        weekly_events_per_city(Warehouse(spark, data_dir, work_dir).current()),
        first_week,
    )


def forecast_weeks(weekly: DataFrame, first_week: date) -> DataFrame:
    """Forecast the four weeks starting on ``first_week`` (a Sunday) for each city with events before that date.

    The forecast applies a weekly growth rate to the city's level, a weighted mean of its last eight weeks with
    outliers clipped. Decay and growth are shared by all cities and chosen by grid search to minimize absolute error
    in rolling-origin backtests. Each origin needs eight weeks of history and a four-week horizon that ends by
    ``first_week``. ``baseline`` is the unweighted eight-week mean.
    """
    if first_week.isoweekday() != 7:
        raise ValueError(f"weeks start on Sunday, and {first_week} is none")
    series, metrics = materialize_with_metrics(
        _build_weekly_series(weekly, first_week), earliest=F.min("earliest")
    )
    # Skip origins that follow eight empty weeks: every candidate forecasts zero, so they cannot affect the selection.
    active_origins_sql = f"array_distinct(flatten(transform(map_keys(counts), w -> sequence(w + 1, w + {_WEEKS_BACK}))))"
    origins_sql = f"filter({active_origins_sql}, w -> w BETWEEN {(metrics['earliest'] or 0) + _WEEKS_BACK} AND {-_WEEKS_AHEAD})"
    backtests = _compute_forecasts(series, origins_sql, _DECAYS, _GROWTHS)
    error = F.expr("round(sum(abs(forecast - actual)), 6) AS error")
    ranked_params = (
        backtests.groupBy("decay", "growth")
        .agg(error)
        .orderBy("error", F.abs("growth"), F.desc("decay"), "growth")
    )
    decay, growth, _ = ranked_params.first() or (1.0, 0.0, None)
    return _compute_forecasts(series, "array(0L)", [decay], [growth]).selectExpr(
        "city",
        f"DATE'{first_week}' + 7 * ahead AS week_start",
        "actual",
        "baseline",
        "forecast",
    )


def _build_weekly_series(weekly: DataFrame, first_week: date) -> DataFrame:
    """Build a sparse ``counts`` map per city from week offset to event count, where ``first_week`` is offset 0."""
    return (
        weekly.withColumn(
            "week", F.expr(f"datediff(week_start, DATE'{first_week}') DIV 7")
        )
        .groupBy("city")
        .agg(
            F.min("week").alias("earliest"),
            F.expr("map_from_entries(collect_list((week, n_events))) AS counts"),
        )
        .filter("earliest < 0")
    )


def _compute_forecasts(
    series: DataFrame,
    origins_sql: str,
    decays: Iterable[float],
    growth_rates: Iterable[float],
) -> DataFrame:
    """Forecast per city and parameter combination from the weeks before each origin in the array ``origins_sql``."""

    def counts_sql(start_offset: int, end_offset: int) -> str:
        return f"transform(sequence(origin + {start_offset}, origin + {end_offset}), w -> coalesce(try_element_at(counts, w), 0))"

    def array_sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0D, (so_far, value) -> so_far + value)"

    def weighted_mean_sql(value_sql: str) -> str:
        weighted_sql = f"transform(weights, (weight, i) -> weight * {value_sql})"
        return f"{array_sum_sql(weighted_sql)} / {array_sum_sql('weights')}"

    age_sql = f"({_WEEKS_BACK} - i)"
    return (
        series.withColumn("origin", F.explode(F.expr(origins_sql)))
        .withColumn("past", F.expr(counts_sql(-_WEEKS_BACK, -1)))
        .withColumn("to_come", F.expr(counts_sql(0, _WEEKS_AHEAD - 1)))
        .withColumn(
            "spike_limit", F.expr(f"3 * sort_array(past)[{_WEEKS_BACK // 2}] + 5")
        )
        .withColumn("baseline", F.expr(f"{array_sum_sql('past')} / {_WEEKS_BACK}"))
        .withColumn("decay", F.explode(F.lit(list(decays))))
        .withColumn(
            "weights", F.expr(f"transform(past, (n, i) -> pow(decay, {age_sql}))")
        )
        .withColumn("level", F.expr(weighted_mean_sql("least(past[i], spike_limit)")))
        .withColumn("age", F.expr(weighted_mean_sql(age_sql)))
        .withColumn("growth", F.explode(F.lit(list(growth_rates))))
        .withColumn("ahead", F.explode(F.lit(list(range(_WEEKS_AHEAD)))))
        .selectExpr(
            "*",
            "to_come[ahead] AS actual",
            "level * pow(1 + growth, age + ahead) AS forecast",
        )
    )
