"""Tests that publishing shuffles far fewer bytes than a plain repartition of the curated rows."""

from random import Random

import pytest

from roadledger import schemas
from roadledger.operators.bundles import pack_string_columns
from roadledger.operators.projections import add_row_index
from roadledger.periods import DEFAULT_PERIODS
from roadledger.plans import publication
from roadledger.sinks import outputs
from roadledger.sources.tables import Tables
from roadledger.storage import materialise
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.traffic import shuffled_bytes, traffic_of


@pytest.fixture(scope="module")
def curated(spark):
    rng = Random(1)
    labels = ["NÃO INFORMADO", "PISO SECO", "CAMPO", "RODOVIA COM TRÊS FAIXAS"]
    string_columns = [
        field.name for field in schemas.CURATED if field.dataType == schemas.STRING
    ]
    rows = [
        {name: rng.choice(labels) for name in string_columns}
        | {"id_mits": number, "latitude": 1.0, "longitude": 2.0, "source_year": 2024}
        for number in range(4000)
    ]
    return materialise(make_df(spark, schemas.CURATED, rows).coalesce(1), "curated")


@pytest.fixture(scope="module")
def allowance(curated):
    return 0.7 * shuffled_bytes(curated.repartition("id_mits"))


@pytest.fixture
def job(spark, curated, empty_source, tmp_path, monkeypatch):
    monkeypatch.setattr(publication, "curate", lambda *_: curated)
    return publication.Publication(
        Tables(spark, empty_source), str(tmp_path), DEFAULT_PERIODS
    )


def test_resumed_run_stays_within_shuffle_budget(spark, job, allowance, monkeypatch):
    def interrupt_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(outputs, "write_spatial_table", interrupt_write)
        job.run()
    with traffic_of(spark) as metrics:
        assert "spatial" in job.run(resume=True)
    assert 0 < metrics.shuffled_bytes < allowance


def test_full_run_stays_within_shuffle_budget(spark, job, allowance):
    with traffic_of(spark) as metrics:
        assert len(job.run()) == 9
    assert 0 < metrics.shuffled_bytes < allowance


def test_spatial_write_stays_within_shuffle_budget(spark, curated, allowance, tmp_path):
    target = outputs.FolderTarget(spark, str(tmp_path), "spatial")
    with traffic_of(spark) as metrics:
        outputs.write_spatial_table(curated, target)
    assert 0 < metrics.shuffled_bytes < allowance
    assert target.read().columns == schemas.SPATIAL.names


def test_add_row_index_stays_within_shuffle_budget(curated, allowance):
    assert 0 < shuffled_bytes(add_row_index(curated)) < allowance


@pytest.fixture(scope="module")
def spelt_out(curated):
    """Return the shuffle size in bytes of packed rows without dictionary encoding."""
    return shuffled_bytes(pack_string_columns(curated).repartition("id_mits"))


def test_spatial_write_dictionary_encodes_common_labels_for_shuffle(
    spark, curated, spelt_out, tmp_path
):
    target = outputs.FolderTarget(spark, str(tmp_path), "spatial")
    with traffic_of(spark) as metrics:
        outputs.write_spatial_table(curated, target)
    assert 0 < metrics.shuffled_bytes < 0.6 * spelt_out
    assert_same_rows(
        target.read().drop("geometry", "index"),
        collect_rows(curated.drop("source_year")),
    )


def test_row_index_is_independent_of_dictionary_encoding(curated, spelt_out):
    assert shuffled_bytes(add_row_index(curated)) < 0.6 * spelt_out
    relabelled_df = curated.replace("CAMPO", "CIDADE")
    forward_df = add_row_index(curated.union(relabelled_df))
    reversed_df = add_row_index(relabelled_df.union(curated))
    assert_same_rows(forward_df, collect_rows(reversed_df))
