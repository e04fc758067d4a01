"""Accident analytics by highway kilometre and road segment.

Inputs are accident rows (see ``operators.incidents``). All windows run over per-km aggregates, so
partition size is bounded by highway length rather than traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lag,
    row_number,
    when,
)

from roadledger.functions.chainage import lot_number
from roadledger.functions.measures import total
from roadledger.functions.text import remove_spaces
from roadledger.operators import network
from roadledger.operators.incidents import (
    ROAD_LOCATION_COLUMNS,
    count_casualties,
    count_distinct_accidents,
    filter_days_between,
)
from roadledger.operators.joins import join_intervals
from roadledger.operators.lookups import Lookups, Recoding
from roadledger.periods import Periods
from roadledger.schemas import KEY


def _filter_known_km(df: DataFrame) -> DataFrame:
    return df.filter(col("num_km").isNotNull())


def build_km_profile(accidents_df: DataFrame, radius_km: int = 2) -> DataFrame:
    """Aggregate each km with accidents, adding totals within ``radius_km`` and cumulative share."""
    highway_window = Window.partitionBy("highway")
    km_window = highway_window.orderBy(col("num_km").cast("long"))
    accident_sum = F.sum("accidents")
    return count_casualties(
        _filter_known_km(accidents_df), ROAD_LOCATION_COLUMNS
    ).select(
        *ROAD_LOCATION_COLUMNS,
        "accidents",
        "injured",
        "deaths",
        accident_sum.over(km_window.rangeBetween(-radius_km, radius_km)).alias(
            "nearby_accidents"
        ),
        (accident_sum.over(km_window) / accident_sum.over(highway_window)).alias(
            "running_share"
        ),
    )


def find_critical_points(
    accidents_df: DataFrame, periods: Periods, top_n: int = 10
) -> DataFrame:
    """Return each operator's ``top_n`` kilometres by severity, with a count of years affected."""
    filtered_df = filter_days_between(
        _filter_known_km(accidents_df), periods.first_day, periods.last_day
    )
    years = range(periods.years[0], periods.years[-1] + 1)
    per_accident = filtered_df.withColumn("year", F.year("day")).groupBy(
        *KEY, *ROAD_LOCATION_COLUMNS, "injured", "deaths"
    )
    per_accident = per_accident.agg(
        *(bool_or(col("year") == year).alias(f"in_{year}") for year in years)
    )
    rank_window = Window.partitionBy("cod_concessionaria").orderBy(
        desc("deaths"), desc("injured"), desc("accidents"), *ROAD_LOCATION_COLUMNS
    )
    sites_df = per_accident.groupBy("cod_concessionaria", *ROAD_LOCATION_COLUMNS).agg(
        count("*").alias("accidents"),
        total("injured"),
        total("deaths"),
        sum(bool_or(f"in_{year}").cast("int") for year in years).alias(
            "years_affected"
        ),
    )
    ranked_df = sites_df.select(
        "cod_concessionaria",
        row_number().over(rank_window).alias("rank_no"),
        *sites_df.columns[1:],
    )
    return ranked_df.filter(col("rank_no") <= top_n)


def find_critical_stretches(
    accidents_df: DataFrame, min_ratio: int = 2, max_step_km: int = 2
) -> DataFrame:
    """Merge critical kilometres at most ``max_step_km`` apart into stretches.

    A km is critical if its accident count is at least ``min_ratio`` times the highway's mean.
    ``accidents`` includes the non-critical kilometres inside each stretch.
    """
    highway_window = Window.partitionBy("highway")
    km_window = highway_window.orderBy("num_km")
    km = col("num_km").cast("long")
    accidents = col("accidents")
    site_count = count("*").over(highway_window)
    highway_total = F.sum(accidents).over(highway_window)
    is_critical = accidents * site_count >= min_ratio * highway_total
    return (
        count_distinct_accidents(_filter_known_km(accidents_df), ROAD_LOCATION_COLUMNS)
        .withColumns(
            {"is_critical": is_critical, "running": F.sum(accidents).over(km_window)}
        )
        .filter("is_critical")
        .withColumn("step", km - lag(km).over(km_window))
        .withColumn("stretch", count_if(col("step") > max_step_km).over(km_window))
        .groupBy("highway", "stretch")
        .agg(
            F.min("num_km").alias("from_km"),
            F.max("num_km").alias("to_km"),
            count("*").alias("critical_sites"),
            (F.max("running") - F.min(col("running") - accidents)).alias("accidents"),
        )
        .drop("stretch")
    )


def compute_segment_accident_density(
    accidents_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Compute accidents per km by segment. An accident on a shared boundary counts in both."""
    distinct_segments_df = network.get_measurable_segments(segments_df).distinct()
    matched_df = join_intervals(
        accidents_df,
        distinct_segments_df,
        highway="highway",
        km="km",
        bounds=network.SEGMENT_BOUNDS,
    )
    length = col("km_final") - col("km_inicial")
    return (
        distinct_segments_df.join(
            count_distinct_accidents(matched_df, distinct_segments_df.columns),
            distinct_segments_df.columns,
            "left",
        )
        .fillna(0, ["accidents"])
        .withColumn("accidents_per_km", col("accidents") / length)
    )


def compute_accident_rate_per_km(
    accidents_df: DataFrame,
    segments_df: DataFrame,
    lookups: Lookups,
    administrator: str = network.REGULATOR,
) -> DataFrame:
    """Compute accidents and deaths per km of road under concession, by lot and highway.

    A full outer join keeps roads with no accidents and accidents with no matching road, since
    either indicates missing data.
    """
    join_keys = ["lote", "highway"]
    operator_recoding = Recoding(
        "concessionaire", col("cod_concessionaria"), keep_miss=False
    )
    keyed_df = lookups.recode(
        accidents_df, {"operator": operator_recoding}
    ).withColumns(
        {"lote": lot_number(col("operator")), "highway": remove_spaces(col("highway"))}
    )
    counts_df = count_casualties(keyed_df.filter(col("lote").isNotNull()), join_keys)
    lengths_df = (
        network.normalise_segments(
            network.concession_segments(segments_df, administrator)
        )
        .dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(total("extensao").alias("length_km"))
    )
    positive_length = when(col("length_km") > 0, col("length_km"))
    return (
        lengths_df.join(
            counts_df.select(*join_keys, "accidents", "deaths"), join_keys, "full"
        )
        .fillna(0, ["accidents", "deaths"])
        .withColumn("accidents_per_km", col("accidents") / positive_length)
        .withColumn("deaths_per_km", col("deaths") / positive_length)
    )
