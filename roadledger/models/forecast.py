"""A year-ahead forecast of each operator's monthly accidents."""

from datetime import timedelta
from math import fsum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    floor,
    lit,
    months_between,
    trunc,
    when,
)

from roadledger.functions.temporal import explode_months
from roadledger.operators.incidents import count_distinct_accidents, filter_days_between
from roadledger.periods import Periods
from roadledger.storage import materialise

# Pseudocount added to every calendar month, which smooths seasonality when data is sparse.
_SEASON_PRIOR = 20.0


def forecast_monthly_accidents(
    df: DataFrame, periods: Periods, half_life_years: float = 2.0
) -> DataFrame:
    """Forecast the last twelve full months from earlier data, and return them with the actuals.

    A single operator's monthly counts are too noisy to estimate seasonality. The forecast is
    therefore the product of the network's latest yearly total, the month's network-wide seasonal
    share and the operator's share of the network. Both shares down-weight older years by
    exponential decay with ``half_life_years``.
    """
    end = (periods.last_day + timedelta(days=1)).replace(day=1)
    start = end.replace(year=end.year - 1)
    last_day = end - timedelta(days=1)
    dated_df = filter_days_between(df, periods.first_day, last_day).withColumn(
        "month_start", trunc("day", "month")
    )
    counts_df = materialise(
        count_distinct_accidents(dated_df, ["cod_concessionaria", "month_start"]),
        "months",
    )

    history_df = counts_df.filter(col("month_start") < start)
    years_back = floor((months_between(lit(start), "month_start") - 1) / 12)
    decayed_sum = F.sum(
        col("accidents") * F.pow(0.5, years_back / half_life_years)
    ).alias("faded")
    last_year_sum = F.sum(when(years_back == 0, col("accidents")).otherwise(0)).alias(
        "latest"
    )
    month_totals = (
        history_df.groupBy(F.month("month_start").alias("month"))
        .agg(decayed_sum, last_year_sum)
        .collect()
    )

    seasonal_weights = {month: _SEASON_PRIOR for month in range(1, 13)}
    seasonal_weights.update(
        {row.month: _SEASON_PRIOR + row.faded for row in month_totals}
    )
    month_weight = element_at(
        lit(list(seasonal_weights.values())), F.month("month_start")
    )
    month_share = month_weight / fsum(seasonal_weights.values())
    operator_share = col("faded") / fsum(row.faded for row in month_totals)
    yearly_total = sum(row.latest for row in month_totals)
    return (
        history_df.groupBy("cod_concessionaria")
        .agg(decayed_sum)
        .withColumn("month_start", explode_months(start, last_day))
        .join(counts_df, ["cod_concessionaria", "month_start"], "left")
        .select(
            "cod_concessionaria",
            "month_start",
            coalesce("accidents", lit(0)).alias("actual"),
            (yearly_total * month_share * operator_share).alias("forecast"),
        )
    )
