"""Accident frequency and severity by class, cause and road condition."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from roadledger.functions.measures import total
from roadledger.functions.severity import VICTIMLESS_ACCIDENT
from roadledger.functions.text import NOT_REPORTED, is_informative, strip
from roadledger.operators.incidents import count_casualties, count_distinct_accidents
from roadledger.operators.lookups import Lookups
from roadledger.operators.sizing import broadcast_if_small
from roadledger.operators.standardise import label_recoding
from roadledger.storage import materialise

ROAD_FACTORS = (
    "pavimento",
    "tipo_pista",
    "tracado_pista",
    "perfil_pista",
    "local_ocorrencia",
)
CIRCUMSTANCES = (
    "classe",
    "condicao_meteriologica",
    "iluminacao",
    "local_ocorrencia",
    "pavimento",
    "perfil_pista",
    "tipo_pista",
    "tracado_pista",
    "visibilidade",
)


def aggregate_by_class(details_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute accident counts and fatality rates by class and subclass.

    ``details_df`` must include casualty counts.
    """
    recodings = {
        "classe": label_recoding("class"),
        "subclasse": label_recoding("subclass"),
    }
    counts_df = count_casualties(
        lookups.recode(details_df, recodings), list(recodings)
    ).drop("fatal_accidents")
    class_total = F.sum("accidents").over(Window.partitionBy("classe"))
    return counts_df.withColumns(
        {
            "deaths_per_100": 100 * col("deaths") / col("accidents"),
            "share_of_class": col("accidents") / class_total,
        }
    )


def find_leading_causes(
    details_df: DataFrame, lookups: Lookups, coverage: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return each operator's top causes until their cumulative share reaches ``coverage``."""
    causes_df = lookups.recode(details_df, {"cause": label_recoding("cause")})
    reported_df = causes_df.filter(col("cause") != NOT_REPORTED)
    counts_df = count_distinct_accidents(reported_df, ["cod_concessionaria", "cause"])
    operator_window = Window.partitionBy("cod_concessionaria")
    rank_window = operator_window.orderBy(desc("accidents"), "cause")
    preceding_total = col("running") - col("accidents")
    return (
        counts_df.withColumns(
            {
                "rank_no": row_number().over(rank_window),
                "running": F.sum("accidents").over(rank_window),
                "explained": F.sum("accidents").over(operator_window),
            }
        )
        .filter(
            preceding_total * coverage.denominator
            < col("explained") * coverage.numerator
        )
        .select(
            "cod_concessionaria",
            "rank_no",
            "cause",
            "accidents",
            (col("running") / col("explained")).alias("running_share"),
        )
    )


def compute_road_condition_risk(
    curated_df: DataFrame, factors: Sequence[str] = ROAD_FACTORS
) -> DataFrame:
    """Compute each road condition's fatal share and risk relative to its factor's other values."""
    is_fatal = (col("vitima_fatal") > 0).alias("is_fatal")
    counts_df = (
        curated_df.unpivot(is_fatal, list(factors), "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(
            count("*").alias("acidentes"), count_if("is_fatal").alias("fatal_accidents")
        )
    )
    # Free text has unbounded cardinality, so join the totals instead of using a window.
    informative_df = materialise(counts_df, "conditions").filter(
        is_informative(strip(col("factor_value")))
    )
    totals_df = informative_df.groupBy("factor").agg(
        F.sum("acidentes").alias("all_accidents"),
        F.sum("fatal_accidents").alias("all_fatal"),
    )
    fatal_share = col("fatal_accidents") / col("acidentes")
    baseline_share = try_divide(
        col("all_fatal") - col("fatal_accidents"),
        col("all_accidents") - col("acidentes"),
    )
    # Safe to broadcast: there is one row per factor, and the factors are a fixed list of columns.
    return informative_df.join(broadcast(totals_df), "factor").select(
        *informative_df.columns,
        fatal_share.alias("fatal_share"),
        try_divide(fatal_share, baseline_share).alias("relative_risk"),
    )


def _find_frequent_itemsets(
    profiles_df: DataFrame, columns: Sequence[str], min_count: int
) -> DataFrame:
    """Find itemsets that occur in at least ``min_count`` accidents; null is a wildcard.

    Columns are exploded three at a time into their value and the wildcard. Adding items cannot
    make an infrequent itemset frequent (the Apriori property), so its rows are pruned before the
    next batch. This avoids expanding each profile into all of its subsets.
    """
    agg_exprs = [total("acidentes"), total("harmful")]
    expanded_cols: list[str] = []
    for batch in batched(columns, 3):
        for name in batch:
            value_or_wildcard = array_distinct(array(col(name), lit(None)))
            profiles_df = profiles_df.withColumn(name, explode(value_or_wildcard))
        expanded_cols += batch
        itemsets_df = (
            profiles_df.groupBy(expanded_cols)
            .agg(*agg_exprs)
            .filter(col("acidentes") >= min_count)
        )
        if len(expanded_cols) == len(columns):
            break
        frequent_df = materialise(
            itemsets_df.select(struct(*expanded_cols).alias("choice")), "choices"
        )
        join_condition = struct(*expanded_cols) == col("choice")
        pruned_df = profiles_df.join(
            broadcast_if_small(frequent_df), join_condition, "left_semi"
        )
        profiles_df = pruned_df.groupBy(*columns).agg(*agg_exprs)
    return itemsets_df


def find_risky_condition_sets(
    curated_df: DataFrame,
    columns: Sequence[str] = CIRCUMSTANCES,
    min_support: Fraction = Fraction(1, 100),
    min_lift: Fraction = Fraction(6, 5),
) -> DataFrame:
    """Find frequent condition sets, of any size, with an elevated share of casualty accidents.

    A set must cover at least ``min_support`` of all accidents. Its ``lift``, the share of accidents
    with casualties divided by the overall share, must be at least ``min_lift``. Both thresholds
    are checked with exact arithmetic.
    """
    has_casualties = col("categoria") != VICTIMLESS_ACCIDENT
    counts_df = curated_df.groupBy(*columns).agg(
        count("*").alias("acidentes"), count_if(has_casualties).alias("harmful")
    )
    profiles_df = materialise(counts_df, "profiles")
    total_accidents, total_harmful = profiles_df.agg(
        total("acidentes"), total("harmful")
    ).first()
    informative_values = {
        name: when(is_informative(strip(col(name))), col(name)) for name in columns
    }
    itemsets_df = _find_frequent_itemsets(
        profiles_df.withColumns(informative_values),
        columns,
        ceil(total_accidents * min_support),
    )

    def multiply_exact(name: str, factor: int) -> Column:
        return col(name).cast("decimal(19, 0)") * lit(factor).cast("decimal(18, 0)")

    items = array_compact(array(*(concat(lit(f"{name}="), name) for name in columns)))
    meets_min_lift = multiply_exact(
        "harmful", total_accidents * min_lift.denominator
    ) >= multiply_exact("acidentes", total_harmful * min_lift.numerator)
    base_rate = total_harmful / total_accidents if total_accidents else 0.0
    return itemsets_df.filter(
        meets_min_lift & (col("harmful") > 0) & (size(items) > 0)
    ).select(
        array_join(items, "|").alias("item_set"),
        size(items).alias("item_count"),
        "acidentes",
        "harmful",
        try_divide(col("harmful") / col("acidentes"), lit(base_rate)).alias("lift"),
    )
