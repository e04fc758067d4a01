"""Tests that concurrent writes in one Spark session do not reset each other's config overrides."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter

from roadledger import schemas
from roadledger.sinks.outputs import OpenData
from roadledger.storage import overwrite_partitions

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("both_open_data", [True, False])
def test_write_keeps_max_file_writers_override_after_earlier_write_finishes(
    spark, tmp_path, monkeypatch, both_open_data
):
    curated_df = spark.range(10).selectExpr(
        "id AS id_mits", "int(2023 + id % 2) AS source_year"
    )
    curated_df = curated_df.to(schemas.CURATED)
    years = [2023, 2024]
    first_started = Event()
    second_started = Event()
    observed_limits = []
    original_limit = spark.conf.get(MAX_FILE_WRITERS_KEY)
    original_save = DataFrameWriter.save

    def synchronised_save(*args, **kwargs):
        if first_started.is_set():
            observed_limits.append(spark.conf.get(MAX_FILE_WRITERS_KEY))
            second_started.set()
            first_future.result(120)
            observed_limits.append(spark.conf.get(MAX_FILE_WRITERS_KEY))
        else:
            first_started.set()
            assert second_started.wait(120)
        original_save(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", synchronised_save)
    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(
            OpenData(spark, f"{tmp_path}/first").write_years, curated_df, years
        )
        assert first_started.wait(120)
        if both_open_data:
            OpenData(spark, f"{tmp_path}/second").write_years(curated_df, years)
        else:
            overwrite_partitions(curated_df, f"{tmp_path}/second", "source_year", years)
    assert observed_limits == ["32", "32"]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == original_limit
