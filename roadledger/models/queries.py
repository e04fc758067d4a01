"""Entry points that fit each model on a folder of source tables.

Trained ML models are saved under ``model`` in the ``output`` folder, and their holdout metrics
under ``table=quality``. If ``output`` is omitted, both are written to a new scratch path.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadledger.models import (
    accident_class,
    expected,
    forecast,
    injury_risk,
    odds,
    zones,
)
from roadledger.operators.incidents import get_incidents, add_casualty_counts
from roadledger.operators.network import get_km_posts
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.plans import inputs
from roadledger.schemas import KEY
from roadledger.sinks.outputs import FolderTarget
from roadledger.sources.tables import Tables
from roadledger.storage import materialise, new_scratch_path


def fatality_odds_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Estimate fatality odds ratios for night, lighting, weekends and multiple vehicles."""
    tables = Tables(spark, source)
    earliest_df = (
        get_incidents(tables.occurrences)
        .groupBy(KEY)
        .agg(F.min("moment").alias("moment"))
    )
    casualties = add_casualty_counts(
        earliest_df.dropna(), tables.victims, tables.lookups
    )
    return odds.estimate_odds_ratios(
        odds.build_observations(casualties, tables.details, tables.vehicles)
    )


def expected_accidents_per_km(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each kilometre's long-run accident count, shrunk towards its highway's mean."""
    tables = Tables(spark, source)
    accidents_df = inputs.accident_rows(tables, "highway", "num_km")
    return expected.estimate_expected_accidents(
        accidents_df, get_km_posts(tables.markers)
    )


def monthly_forecast(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return a year-ahead forecast of each operator's monthly accidents, with the actuals."""
    accidents_df = inputs.accident_rows(Tables(spark, source), "day")
    return forecast.forecast_monthly_accidents(accidents_df, periods)


def accident_zones(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accident locations into 25 zones."""
    accidents_df = inputs.accident_rows(Tables(spark, source), "latitude", "longitude")
    return zones.cluster_accident_zones(accidents_df)


def injury_risk_model(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Score injury risk for the last two years' accidents with a model trained on earlier years."""
    output_dir = output or new_scratch_path(spark, "injury-risk")
    holdout_start = date(periods.years[-1] - 1, 1, 1)
    examples_df = materialise(
        injury_risk.examples(Tables(spark, source), periods), "examples"
    )
    injury_risk.train(examples_df, before=holdout_start).write().overwrite().save(
        f"{output_dir}/model"
    )
    # Reload the model to drop the training summary, which cannot always be serialised to executors.
    model = PipelineModel.load(f"{output_dir}/model")
    scored_df = injury_risk.score(
        model, examples_df.filter(col("day") >= holdout_start)
    )
    FolderTarget(spark, output_dir, "quality").replace(injury_risk.quality(scored_df))
    return scored_df


def impute_accident_class(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict the class from the description for unlabelled accidents and a 20% holdout set."""
    tables = Tables(spark, source)
    output_dir = output or new_scratch_path(spark, "accident-class")
    examples_df = materialise(
        accident_class.build_examples(tables.details, tables.lookups), "examples"
    )
    if model := accident_class.train(examples_df):
        model.write().overwrite().save(f"{output_dir}/model")
    inference_df = examples_df.filter(col("held_out") | col("known_class").isNull())
    predictions_df = accident_class.predict(model, inference_df)
    FolderTarget(spark, output_dir, "quality").replace(
        accident_class.evaluate(predictions_df)
    )
    return predictions_df
