"""Accident time series and trends.

Inputs are accident rows (see ``operators.incidents``). All windows run over daily, monthly or
yearly aggregates, so partition size is bounded by the date range rather than data volume.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    hour,
    lag,
    lit,
    max_by,
    min_by,
    rank,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from roadledger.functions.measures import relative_change
from roadledger.functions.temporal import explode_days, explode_months
from roadledger.operators.incidents import (
    count_casualties,
    count_distinct_accidents,
    filter_days_between,
    filter_valid_timestamps,
)
from roadledger.operators.series import fill_gaps
from roadledger.periods import Periods


def _filter_to_periods(df: DataFrame, periods: Periods) -> DataFrame:
    return filter_days_between(df, periods.first_day, periods.last_day)


def compute_yearly_trend(accidents_df: DataFrame, periods: Periods) -> DataFrame:
    """Count accidents and casualties per operator and year, with year-over-year change."""
    years = explode(lit(list(range(periods.years[0], periods.years[-1] + 1))))
    counts_df = count_casualties(
        _filter_to_periods(accidents_df, periods).withColumn(
            "accident_year", year("day")
        ),
        ["cod_concessionaria", "accident_year"],
    )
    year_window = Window.partitionBy("cod_concessionaria").orderBy("accident_year")
    yoy_change = relative_change(col("accidents"), lag("accidents").over(year_window))
    series_df = fill_gaps(counts_df, ["cod_concessionaria"], accident_year=years)
    return series_df.withColumn("accident_change", yoy_change)


def _rolling_sum(
    value_col: str, partition_cols: Sequence[str], order_col: str, window_size: int
) -> Column:
    """Return the trailing sum over ``window_size`` rows, or null until the window is full."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(1 - window_size, 0)
    )
    return when(count("*").over(window) == window_size, F.sum(value_col).over(window))


def build_monthly_series(accidents_df: DataFrame, periods: Periods) -> DataFrame:
    """Count accidents and deaths per highway for every month, with rolling 12-month totals."""
    counts_df = count_casualties(
        _filter_to_periods(accidents_df, periods).withColumn(
            "month_start", trunc("day", "month")
        ),
        ["highway", "month_start"],
    ).select("highway", "month_start", "accidents", "deaths")
    months = explode_months(periods.first_day, periods.last_day)
    return fill_gaps(counts_df, ["highway"], month_start=months).withColumns(
        {
            f"{metric}_12m": _rolling_sum(metric, ["highway"], "month_start", 12)
            for metric in ("accidents", "deaths")
        }
    )


def build_daily_series(accidents_df: DataFrame, periods: Periods) -> DataFrame:
    """Build a network-wide daily series with a 7-day moving average and year-to-date deaths."""
    counts_df = count_casualties(
        _filter_to_periods(accidents_df, periods), ["day"]
    ).drop("fatal_accidents")
    ytd_window = Window.partitionBy(year("day")).orderBy("day")
    return (
        fill_gaps(counts_df, [], day=explode_days(periods.first_day, periods.last_day))
        .withColumn("mean_7d", _rolling_sum("accidents", [], "day", 7) / 7)
        .withColumn("deaths_to_date", F.sum("deaths").over(ytd_window))
        .withColumnRenamed("day", "accident_day")
    )


def build_hour_weekday_profile(accidents_df: DataFrame) -> DataFrame:
    """Count accidents and fatal accidents in each of the 168 hours of the week; Monday is day 1."""
    dimensions = {"weekday_no": weekday("day") + 1, "hour_no": hour("moment")}
    counts_df = count_casualties(
        filter_valid_timestamps(accidents_df).withColumns(dimensions), list(dimensions)
    )
    profile_df = fill_gaps(
        counts_df.drop("injured", "deaths"),
        [],
        weekday_no=explode(lit(list(range(1, 8)))),
        hour_no=explode(lit(list(range(24)))),
    )
    total_accidents = F.sum("accidents").over(Window.partitionBy())
    return profile_df.withColumns(
        {
            "accident_share": try_divide("accidents", total_accidents),
            "fatal_share": try_divide("fatal_accidents", "accidents"),
        }
    )


def _subtract_one_year(day: date) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year - 1, day.month, 28 if is_leap_day else day.day)


def compare_year_to_date(accidents_df: DataFrame, as_of: date) -> DataFrame:
    """Compare each highway's year-to-date metrics at ``as_of`` with the same period last year."""
    prior_as_of = _subtract_one_year(as_of)
    is_current_year = year("day") == as_of.year
    comparison_df = filter_days_between(
        accidents_df, date(prior_as_of.year, 1, 1), as_of
    )
    comparison_df = comparison_df.filter(
        is_current_year | (col("day") <= prior_as_of)
    ).withColumn("is_now", is_current_year)
    agg_exprs = [
        F.sum(when(col("is_now") == (period == "now"), col(metric)).otherwise(0)).alias(
            f"{metric}_{period}"
        )
        for metric in ("accidents", "injured", "deaths")
        for period in ("now", "before")
    ]
    yoy_change = relative_change(col("accidents_now"), col("accidents_before"))
    counts_df = count_casualties(comparison_df, ["highway", "is_now"])
    return (
        counts_df.groupBy("highway")
        .agg(*agg_exprs)
        .withColumn("accident_change", yoy_change)
    )


def rank_highways(accidents_df: DataFrame, periods: Periods) -> DataFrame:
    """Rank highways in each year by deaths and then accidents, with the previous year's rank."""
    counts_df = count_casualties(
        _filter_to_periods(accidents_df, periods).withColumn(
            "accident_year", year("day")
        ),
        ["accident_year", "highway"],
    )
    rank_window = Window.partitionBy("accident_year").orderBy(
        desc("deaths"), desc("accidents")
    )
    prior_year_window = (
        Window.partitionBy("highway").orderBy("accident_year").rangeBetween(-1, -1)
    )
    return (
        counts_df.drop("fatal_accidents")
        .withColumn("rank_no", rank().over(rank_window))
        .withColumn("previous_rank", F.max("rank_no").over(prior_year_window))
    )


def compute_fatality_free_streaks(
    accidents_df: DataFrame, periods: Periods
) -> DataFrame:
    """Compute each highway's longest and current streak of days without a fatal accident."""
    start_sentinel = periods.first_day - timedelta(days=1)
    end_sentinel = periods.last_day + timedelta(days=1)
    # A fatal accident ends a streak. The day after the range closes each highway's final streak.
    boundaries = array(when(col("deaths") > 0, col("day")), lit(end_sentinel))
    boundary = col("ended_by")
    previous_boundary = lag(boundary).over(
        Window.partitionBy("highway").orderBy(boundary)
    )
    streaks_df = (
        _filter_to_periods(accidents_df, periods)
        .select("highway", explode(boundaries).alias("ended_by"))
        .dropna()
        .distinct()
        .withColumn(
            "first_day", date_add(coalesce(previous_boundary, lit(start_sentinel)), 1)
        )
        .withColumn("days", datediff(boundary, "first_day"))
    )
    sort_key = when(col("days") > 0, struct(-col("days"), "first_day"))
    return streaks_df.groupBy("highway").agg(
        (count("*") - 1).cast("int").alias("fatal_days"),
        F.max("days").alias("longest_days"),
        min_by("first_day", sort_key).alias("longest_from"),
        min_by(date_sub(boundary, 1), sort_key).alias("longest_to"),
        max_by("days", boundary).alias("current_days"),
    )


def detect_anomalous_days(
    accidents_df: DataFrame,
    periods: Periods,
    lookback_weeks: int = 8,
    min_score: float = 2.5,
) -> DataFrame:
    """Detect days when an operator's accident count far exceeds its trailing same-weekday mean.

    ``score`` is a Poisson-style z-score: the standard deviation of a count is roughly the square
    root of its mean. Adding 1 to the variance avoids flagging a single accident after weeks with
    few or none.
    """
    history_df = filter_days_between(
        accidents_df,
        periods.first_day - timedelta(weeks=lookback_weeks),
        periods.last_day,
    )
    baseline_window = (
        Window.partitionBy("cod_concessionaria", weekday("day"))
        .orderBy(unix_date("day"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    expected = (
        coalesce(F.sum("accidents").over(baseline_window), lit(0)) / lookback_weeks
    )
    return (
        count_distinct_accidents(history_df, ["cod_concessionaria", "day"])
        .withColumn("expected", expected)
        .withColumn("score", (col("accidents") - expected) / sqrt(expected + 1))
        .filter((col("score") >= min_score) & (col("day") >= periods.first_day))
        .withColumnRenamed("day", "accident_day")
    )
