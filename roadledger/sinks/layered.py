"""Merge-on-read tables. Each change is appended as a layer, so write cost scales with its size."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.sinks.versioned import TransactionalTable

# Compaction fan-in: this many layers in a tier merge into one layer in the next. After n changes
# a row has been rewritten log n times (in this base). Reads open fewer layers than this per tier.
LAYERS_PER_TIER = 8


@dataclass(frozen=True)
class LayeredTable(TransactionalTable):
    """A table whose content is the result of applying ``combine`` to all appended rows.

    ``combine`` might keep the latest row per key, or sum counts. Pre-applying it to a subset of the
    rows must not change its result. Without it, the table is append-only.
    """

    combine: Callable[[DataFrame], DataFrame] | None = None

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Commit ``rows`` as a new layer, compacting any tiers that become full."""
        head, tier = self._head(), 0
        layers, rows = head["layers"], rows.select(self.schema.names)
        while (
            len(tier_layers := [entry for entry in layers if entry["tier"] == tier])
            >= LAYERS_PER_TIER - 1
        ):
            layers, rows, tier = (
                layers[: -len(tier_layers)],
                rows.union(self._rows_of(tier_layers)),
                tier + 1,
            )
        new_layer = {
            "tier": tier,
            "partitions": self._write(self._combined(rows) if tier else rows),
        }
        self._commit(head, batch_id, layers=[*layers, new_layer])

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return self._combined(self.stored(partitions))

    def stored(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the rows of all layers without applying ``combine``."""
        return self._rows_of(self._head()["layers"], partitions)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows).select(self.schema.names) if self.combine else rows

    def _rows_of(
        self, layers: list[dict], partitions: Iterable[int] | None = None
    ) -> DataFrame:
        return self._open([layer["partitions"] for layer in layers], partitions)

    def _paths_in_use(self) -> set[str]:
        layers = self._head()["layers"]
        return {path for layer in layers for path in layer["partitions"].values()}
