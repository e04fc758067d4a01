"""Tests for the models against held-out data and optimality conditions."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from roadledger.models import accident_class, forecast, injury_risk, odds, queries
from roadledger.periods import DEFAULT_PERIODS
from roadledger.plans.inputs import accident_rows
from roadledger.schemas import KEY
from roadledger.sources.tables import SOURCES, Tables
from roadledger.specifications import expand_sql
from tests.builders import (
    make_accident_tables,
    make_coordinates,
    make_detail,
    occurrence,
)
from tests.comparison import assert_same_rows, collect_rows, run_sql


def query_as_array(query: str, source_dir: str) -> np.ndarray:
    return np.array(collect_rows(run_sql(expand_sql(query), source_dir)), dtype=float)


def read_quality_metrics(spark, output_dir: Path):
    return spark.read.parquet(f"{output_dir}/table=quality").first()


def copy_tables_with_overrides(tables: Tables, target_dir: Path, **overrides) -> str:
    for name in SOURCES.keys() - overrides.keys():
        (target_dir / Path(tables.path(name)).name).symlink_to(tables.path(name))
    for name, df in overrides.items():
        df.write.parquet(Tables(tables.spark, str(target_dir)).path(name))
    return str(target_dir)


@pytest.mark.parametrize("tables", ["sample_source", "awkward_source"])
def test_odds_ratios_minimise_regularised_loss(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    observations = query_as_array(
        """
        SELECT true, hour(moment) NOT BETWEEN 6 AND 18 AS night, isodow(moment) > 5,
               unlit, night AND unlit, ifnull(vehicles > 1, false), deaths > 0
        FROM (SELECT cod_concessionaria, num_ocorrencia, deaths, min(moment) AS moment
              FROM {accident_rows} WHERE moment IS NOT NULL GROUP BY ALL)
        JOIN (SELECT cod_concessionaria, num_ocorrencia, bool_or(ind_iluminacao IS FALSE) AS unlit
              FROM {final_details} GROUP BY ALL) USING (cod_concessionaria, num_ocorrencia)
        LEFT JOIN (SELECT cod_concessionaria, num_ocorrencia, count(*) AS vehicles
                   FROM accident_vehicles WHERE cod_status = 'F' GROUP BY ALL)
            USING (cod_concessionaria, num_ocorrencia)
        """,
        source_dir,
    )
    features = observations[:, :-1]
    is_fatal = observations[:, -1]
    names, odds_ratios, counts = zip(
        *collect_rows(queries.fatality_odds_ratios(spark, source_dir))
    )
    coefficients = np.log(odds_ratios)
    gradient = (
        features.T @ (1 / (1 + np.exp(-features @ coefficients)) - is_fatal)
        + coefficients
    )
    assert list(names) == odds.TERMS and list(counts) == features.sum(axis=0).tolist()
    assert np.abs(gradient).max() < 1e-8


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, sample_source
):
    monthly_counts_sql = """
        SELECT cod_concessionaria, date_trunc('month', day)::DATE, count(DISTINCT num_ocorrencia)
        FROM {dated_accident_rows} GROUP BY ALL
    """
    counts = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(expand_sql(monthly_counts_sql), sample_source))
    }
    forecast_rows = collect_rows(queries.monthly_forecast(spark, sample_source))
    assert len(forecast_rows) == 12 * len({code for code, _ in counts})
    assert all(
        actual == counts.get((code, month), 0)
        for code, month, actual, _ in forecast_rows
    )
    forecast_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in forecast_rows
    )
    baseline_error = sum(
        abs(actual - counts.get((code, month.replace(year=month.year - 1)), 0))
        for code, month, actual, _ in forecast_rows
    )
    assert forecast_error < 0.85 * baseline_error

    history_df = accident_rows(Tables(spark, sample_source), "day").filter(
        "data_ocorrencia <= 20251031"
    )
    history_forecast_df = forecast.forecast_monthly_accidents(
        history_df, DEFAULT_PERIODS
    ).drop("actual")
    assert_same_rows(
        history_forecast_df,
        [(code, month, predicted) for code, month, _, predicted in forecast_rows],
    )


def assert_zones_converged(spark, source_dir) -> float:
    """Assert that clustering converged and return the ratio of within-cluster to total sum of squares."""
    points = query_as_array(
        """
        SELECT DISTINCT cod_concessionaria, num_ocorrencia, latitude, longitude FROM {accident_rows}
        WHERE latitude BETWEEN -26 AND -19 AND longitude BETWEEN -54 AND -43
        """,
        source_dir,
    )[:, 2:]
    zones = sorted(collect_rows(queries.accident_zones(spark, source_dir)))
    centroids = [zone[1:3] for zone in zones]
    assert len(zones) == min(
        25, len(np.unique(points, axis=0))
    ) and centroids == sorted(centroids)
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for zone_no, *centroid, count, sse in zones:
        in_zone = squared_distances.argmin(axis=1) == zone_no - 1
        assert count == in_zone.sum() > 0 and sse == pytest.approx(
            squared_distances[in_zone, zone_no - 1].sum()
        )
        assert np.linalg.norm(points[in_zone].mean(axis=0) - centroid) <= 0.02
    return (
        squared_distances.min(axis=1).sum()
        / ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_zones_are_compact(spark, sample_source):
    assert assert_zones_converged(spark, sample_source) < 0.04


@pytest.mark.parametrize("positions", [3, 25, 60])
def test_zones_converge_for_tightly_clustered_points(spark, source, positions):
    occurrences = [
        occurrence(n, **make_coordinates(-22.01 - n % positions / 10_000, -47.01))
        for n in range(200)
    ]
    assert_zones_converged(spark, source(**make_accident_tables(occurrences)))


def test_injury_risk_meets_auc_threshold_without_label_leakage(
    spark, sample_source, tmp_path
):
    scored_df = queries.injury_risk_model(spark, sample_source, output=str(tmp_path))
    labels, probabilities = np.array(
        collect_rows(scored_df.select("harmful", "probability"))
    ).T
    auc = (probabilities[labels == 1][:, None] > probabilities[labels == 0]).mean()
    assert auc > 0.72 and abs(probabilities.mean() - labels.mean()) < 0.04
    assert read_quality_metrics(spark, tmp_path).auc == pytest.approx(auc, abs=0.005)

    tables = Tables(spark, sample_source)
    holdout_df = injury_risk.examples(tables, DEFAULT_PERIODS).filter(
        "day >= '2025-01-01'"
    )
    saved_model = PipelineModel.load(f"{tmp_path}/model")
    assert_same_rows(
        injury_risk.score(saved_model, holdout_df), collect_rows(scored_df)
    )

    masked_source_dir = copy_tables_with_overrides(
        tables, tmp_path, victims=tables.victims.join(scored_df, KEY, "left_anti")
    )
    rescored_df = queries.injury_risk_model(spark, masked_source_dir)
    assert_same_rows(
        rescored_df.drop("harmful"), collect_rows(scored_df.drop("harmful"))
    )


def test_injury_risk_defaults_to_half_without_training_data(spark, source):
    scored_df = queries.injury_risk_model(
        spark, source(**make_accident_tables([occurrence(1, day=20250101)]))
    )
    assert_same_rows(scored_df, [(1, 1, False, 0.5)])


def test_class_imputation_does_not_leak_holdout_labels(spark, sample_source, tmp_path):
    predictions_df = queries.impute_accident_class(spark, sample_source, str(tmp_path))
    labelled_rows = collect_rows(
        predictions_df.dropna().select("known_class", "predicted_class")
    )
    accuracy = np.mean([actual == predicted for actual, predicted in labelled_rows])
    assert (
        accuracy > 0.75 and predictions_df.filter("predicted_class IS NULL").isEmpty()
    )
    assert read_quality_metrics(spark, tmp_path).accuracy == pytest.approx(accuracy)

    tables = Tables(spark, sample_source)
    masked_label = when(
        col("num_ocorrencia") % 5 != 0, col("desc_class_acid_concessionaria")
    )
    masked_df = accident_class.build_examples(
        tables.details.withColumn("desc_class_acid_concessionaria", masked_label),
        tables.lookups,
    )
    for model in (
        accident_class.train(masked_df),
        PipelineModel.load(f"{tmp_path}/model"),
    ):
        masked_predictions_df = accident_class.predict(
            model, masked_df.filter("known_class IS NULL")
        )
        assert_same_rows(
            masked_predictions_df.drop("known_class"),
            collect_rows(predictions_df.drop("known_class")),
        )


def test_class_imputation_handles_little_or_no_training_data(spark, source):
    holdout_detail = make_detail(
        5, desc_class_acid_concessionaria="capote", desc_sequencia="virou"
    )
    predictions_df = queries.impute_accident_class(
        spark, source(details=[holdout_detail])
    )
    assert collect_rows(predictions_df) == [(1, 5, "CAPOTAMENTO", None)]

    details = [
        holdout_detail,
        make_detail(1, desc_class_acid_concessionaria="batida"),
        make_detail(2),
    ]
    assert_same_rows(
        queries.impute_accident_class(spark, source(details=details)),
        [(1, 5, "CAPOTAMENTO", "COLISÃO"), (1, 2, None, "COLISÃO")],
    )
