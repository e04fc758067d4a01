"""Aggregations of the curated table. As in the daily report, each row counts as one accident."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from roadledger.functions import severity
from roadledger.functions.measures import report_metrics, report_totals, total
from roadledger.operators.constants import single_row_df
from roadledger.operators.joins import skew_join
from roadledger.storage import materialise

CONDITIONS = ("condicao_meteriologica", "visibilidade", "iluminacao")


def aggregate_severity_by_concessionaire(curated_df: DataFrame) -> DataFrame:
    """Aggregate report metrics by operator and category, with each category's accident share."""
    operator_total = F.sum("acidentes").over(Window.partitionBy("concessionaria"))
    metrics_df = curated_df.groupBy("concessionaria", "categoria").agg(
        *report_metrics()
    )
    return metrics_df.withColumn("accident_share", col("acidentes") / operator_total)


def summarise_by_jurisdiction(curated_df: DataFrame) -> DataFrame:
    """Count yearly accidents by category for each jurisdiction and regional office."""
    group_cols = ["source_year", "jurisdicao", "regional_der"]
    categories = {
        "fatal_accidents": severity.FATAL_ACCIDENT,
        "injury_accidents": severity.INJURY_ACCIDENT,
        "victimless_accidents": severity.VICTIMLESS_ACCIDENT,
    }
    # Pre-aggregate, because two distinct counts expand each input row into three.
    road_counts_df = curated_df.groupBy(*group_cols, "rodovia", "concessionaria").agg(
        count("*").alias("acidentes"),
        *(
            count_if(col("categoria") == label).alias(name)
            for name, label in categories.items()
        ),
    )
    return road_counts_df.groupBy(group_cols).agg(
        *map(total, ["acidentes", *categories]),
        count_distinct("rodovia").alias("highways"),
        count_distinct("concessionaria").alias("concessionaires"),
    )


def rollup_by_region_and_municipality(curated_df: DataFrame) -> DataFrame:
    """Roll up report metrics by municipality, region and overall, with share of parent total."""
    region_col = "regiao_administrativa"
    municipalities_df = materialise(
        curated_df.groupBy(region_col, "municipio").agg(*report_metrics()), "towns"
    )
    regions_df = municipalities_df.groupBy(region_col).agg(*report_totals())
    overall_df = municipalities_df.agg(*report_totals())

    region_totals_df = regions_df.select(region_col, col("acidentes").alias("parent"))
    levels = {
        "municipality": skew_join(municipalities_df, region_totals_df, [region_col]),
        "region": regions_df.withColumn(
            "parent", overall_df.select("acidentes").scalar()
        ),
        "total": overall_df,
    }
    municipality_level_df, region_level_df, total_level_df = (
        df.select(lit(level).alias("area_level"), "*") for level, df in levels.items()
    )
    return (
        municipality_level_df.unionByName(region_level_df, allowMissingColumns=True)
        .unionByName(total_level_df, allowMissingColumns=True)
        .withColumn("parent_share", col("acidentes") / col("parent"))
        .drop("parent")
    )


def build_conditions_cube(
    curated_df: DataFrame, dimensions: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Build a cube of accident metrics over ``dimensions``; a null dimension marks a subtotal."""
    metric_cols = ["acidentes", "fatal_accidents", "feridos", "vitima_fatal"]
    # Pre-aggregate to the few distinct combinations, because cube copies rows per grouping set.
    aggregated_df = curated_df.groupBy(*dimensions).agg(
        *report_metrics(), count_if(col("vitima_fatal") > 0).alias("fatal_accidents")
    )
    cube_df = aggregated_df.cube(*dimensions).agg(*map(total, metric_cols))
    # A cube over empty input has no grand total, so add an all-null row to guarantee one.
    padded_df = cube_df.unionByName(
        single_row_df(curated_df.sparkSession), allowMissingColumns=True
    )
    return padded_df.groupBy(*dimensions).agg(*map(total, metric_cols))
