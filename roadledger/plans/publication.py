"""End-to-end job: curate every year, then publish the open data, BI table and spatial table."""

import logging
from collections.abc import Callable, Container
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import date
from functools import partial
from itertools import batched
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from roadledger import schemas
from roadledger.functions.measures import total
from roadledger.operators.constants import create_literal_df
from roadledger.operators.projections import union_by_name
from roadledger.periods import Periods
from roadledger.plans.curation import NO_CORRECTIONS, Corrections, curate, curate_year
from roadledger.plans.ledger import RunLedger
from roadledger.session import partitioned_write
from roadledger.sinks import outputs
from roadledger.sources.tables import CURATION_INPUTS, Tables
from roadledger.storage import overwrite_table

_CURATION_STEP = "curated"
_log = logging.getLogger(__name__)

# Write actions, keyed by the names of the outputs they produce.
_WriteActions = dict[tuple[str, ...], Callable[[], None]]


class Publication:
    """A resumable job that writes all outputs for one output folder.

    The curated table is computed once and stored in the folder, partitioned by year. Every output
    is written from that snapshot, so a resumed run neither repeats curation nor mixes two versions
    of the source.

    Args:
        spatial: target for the spatial point table; defaults to a Parquet table in ``folder``.
        parallel_writes: maximum number of concurrent writes.
        years_per_write: number of years of open data per write; defaults to all. Smaller batches
            take more jobs, but leave less work to repeat after a restart.
    """

    def __init__(
        self,
        tables: Tables,
        folder: str,
        periods: Periods,
        *,
        corrections: Corrections = NO_CORRECTIONS,
        spatial: outputs.Target | None = None,
        parallel_writes: int = 4,
        years_per_write: int | None = None,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.folder = folder
        self.periods = periods
        self.corrections = corrections
        self.parallel_writes = parallel_writes
        self.years_per_write = years_per_write or max(len(periods.years), 1)
        self.open_data = outputs.OpenData(self.spark, folder)
        self.bi = outputs.FolderTarget(self.spark, folder, "bi")
        self.spatial = spatial or outputs.FolderTarget(self.spark, folder, "spatial")
        self.ledger = RunLedger(self.spark, f"{folder}/runs")

    def run(self, resume: bool = False) -> list[str]:
        """Write all outputs or, with ``resume``, only those the last run did not complete.

        Inputs and lookups are validated before anything is written. Returns the outputs written.
        """
        completed_steps = self.ledger.finished() if resume else {}
        curated_df = None
        if _CURATION_STEP not in completed_steps:
            curated_df = curate(
                self.tables.checked(CURATION_INPUTS), self.periods, self.corrections
            )
        run_id = self.ledger.start(self._parameters(), resume)
        with partitioned_write(self.spark, side_by_side=True):
            if curated_df is not None:
                overwrite_table(
                    curated_df,
                    f"{self.folder}/{_CURATION_STEP}",
                    partition_by=["source_year"],
                )
                self._record(run_id, _CURATION_STEP)
            pending_writes = self._pending_writes(completed_steps)
            self._write_all(run_id, pending_writes)
        return [name for output_names in pending_writes for name in output_names]

    def curated(self) -> DataFrame:
        """Read the stored curated table that the outputs are written from."""
        return self.spark.read.schema(schemas.CURATED).parquet(
            f"{self.folder}/{_CURATION_STEP}"
        )

    def _record(self, run_id: int, step: str) -> None:
        self.ledger.record(run_id, step)
        _log.info("run %d in %s finished %s", run_id, self.folder, step)

    def _parameters(self) -> dict:
        return {
            "years": list(self.periods.years),
            "as_of": self.periods.as_of.isoformat(),
            "corrections": asdict(self.corrections),
        }

    def _pending_writes(self, completed_steps: Container[str]) -> _WriteActions:
        curated_df, writes = self.curated(), {}
        pending_years = [
            year for year in self.periods.years if f"csv_{year}" not in completed_steps
        ]
        for years in batched(pending_years, self.years_per_write):
            output_names = tuple(f"csv_{year}" for year in years)
            writes[output_names] = partial(
                self.open_data.write_years, curated_df, years
            )
        if "bi" not in completed_steps:
            writes[("bi",)] = partial(outputs.write_bi_table, curated_df, self.bi)
        if "spatial" not in completed_steps:
            writes[("spatial",)] = partial(
                outputs.write_spatial_table, curated_df, self.spatial
            )
        return writes

    def _write_all(self, run_id: int, writes: _WriteActions) -> None:
        """Write the outputs and record them in the ledger. No new write starts after a failure."""
        failed = Event()

        @inheritable_thread_target(self.spark)
        def write_and_record(output_names: tuple[str, ...]) -> None:
            if failed.is_set():
                return
            try:
                writes[output_names]()
                for name in output_names:
                    self._record(run_id, name)
            except BaseException:
                failed.set()
                raise

        with ThreadPoolExecutor(self.parallel_writes) as pool:
            list(pool.map(write_and_record, writes))

    def summary(self) -> DataFrame:
        """Return one row per completed output, with metrics from its stored data and its run ID."""
        run_ids = {
            name: run_id
            for name, run_id in self.ledger.finished().items()
            if name != _CURATION_STEP
        }
        column_counts = dict.fromkeys(run_ids, len(schemas.OPEN_DATA))
        metric_cols = ["data", "vitima_ilesa", "vitima_fatal"]
        output_dfs = [
            self.curated().limit(0).select(lit("").alias("output_name"), *metric_cols)
        ]
        if years := [year for year in self.periods.years if f"csv_{year}" in run_ids]:
            name = concat(lit("csv_"), col("source_year").cast("string"))
            output_dfs.append(
                self.open_data.read(years).select(
                    name.alias("output_name"), *metric_cols
                )
            )
        for name, target in (("bi", self.bi), ("spatial", self.spatial)):
            if name in run_ids:
                df = target.read()
                column_counts[name] = len(df.columns)
                output_dfs.append(
                    df.select(lit(name).alias("output_name"), *metric_cols)
                )

        metrics_df = (
            union_by_name(output_dfs)
            .groupBy("output_name")
            .agg(
                count("*").alias("row_count"),
                total("vitima_ilesa").alias("unhurt"),
                total("vitima_fatal").alias("deaths"),
                F.min("data").alias("first_day"),
                F.max("data").alias("last_day"),
            )
        )
        metadata_df = create_literal_df(
            self.spark,
            [(name, column_counts[name], run_id) for name, run_id in run_ids.items()],
            "output_name string, column_count int, written_by_run int",
        )
        return (
            metadata_df.join(metrics_df, "output_name", "left")
            .fillna(0, subset=["row_count", "unhurt", "deaths"])
            .select(
                "output_name",
                "row_count",
                "column_count",
                "unhurt",
                "deaths",
                "first_day",
                "last_day",
                "written_by_run",
            )
        )


def refresh_year(
    tables: Tables,
    folder: str,
    year: int,
    as_of: date,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Curate one year, overwrite its open data and read it back. Other years are unchanged."""
    curated_df = curate_year(tables.checked(CURATION_INPUTS), year, as_of, corrections)
    open_data = outputs.OpenData(tables.spark, folder)
    open_data.write_year(curated_df, year)
    return open_data.read([year]).drop("source_year")
