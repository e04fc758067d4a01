"""A durable record of which publication run completed each output."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from roadledger import storage

_START_FILE = "started.json"


@dataclass(frozen=True)
class RunLedger:
    """Tracks each run in a numbered folder with a start record and a marker per completed step.

    The ledger is append-only. A run either starts from scratch, which invalidates all earlier
    marker files, or resumes the previous run and inherits its markers.
    """

    spark: SparkSession
    folder: str

    def _run_folder(self, run_id: int) -> str:
        return f"{self.folder}/{run_id:06d}"

    def _last_run(self) -> int:
        """Return the ID of the latest run with a start record, or 0 if there is none."""
        for name in reversed(storage.list_names(self.spark, self.folder)):
            if _START_FILE in storage.list_names(self.spark, f"{self.folder}/{name}"):
                return int(name)
        return 0

    def _start_record(self, run_id: int) -> dict:
        return json.loads(
            storage.read_text(self.spark, f"{self._run_folder(run_id)}/{_START_FILE}")
        )

    def start(self, parameters: dict, resume: bool) -> int:
        """Start the next run and return its ID. Resuming requires unchanged ``parameters``."""
        last_run_id = self._last_run()
        is_resuming = resume and last_run_id > 0
        if (
            is_resuming
            and (last_parameters := self._start_record(last_run_id)["parameters"])
            != parameters
        ):
            raise ValueError(
                f"run {last_run_id} cannot be resumed with other parameters than {last_parameters}"
            )
        record = json.dumps({"parameters": parameters, "resumes": is_resuming})
        storage.create_text(
            self.spark, f"{self._run_folder(last_run_id + 1)}/{_START_FILE}", record
        )
        return last_run_id + 1

    def record(self, run_id: int, step: str) -> None:
        """Mark ``step`` as completed by the given run."""
        storage.create_text(self.spark, f"{self._run_folder(run_id)}/{step}", "")

    def finished(self) -> dict[str, int]:
        """Map each step completed since the last fresh start to the run that completed it."""
        completed_steps = {}
        for run_id in range(self._last_run(), 0, -1):
            file_names = storage.list_names(self.spark, self._run_folder(run_id))
            completed_steps.update(
                {name: run_id for name in file_names if name != _START_FILE}
            )
            if not self._start_record(run_id)["resumes"]:
                break
        return completed_steps
