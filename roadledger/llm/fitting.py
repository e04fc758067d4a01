"""Size-limited training data sampling and the optimiser shared by the models."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from roadledger.llm.batches import valid_utf8_text
from roadledger.llm.corpus import text_or_empty

_SAMPLING_HASH_RANGE = 1 << 48


class SampleLimit(NamedTuple):
    """Upper limits on the size of a training sample. Scoring always covers every row."""

    rows: int = 4000
    text_bytes: int = 24 << 20
    labels: int = 256


def sample_training_data(examples: DataFrame, limit: SampleLimit) -> DataFrame:
    """Sample distinct ``text`` and ``label`` pairs within ``limit``, in a deterministic order.

    Rows are sampled by a hash of their text, so the result does not depend on partitioning. The
    sample is stratified equally over the most frequent labels, and ``weight`` is the inverse
    sampling rate. Null labels and texts above a sixteenth of the byte limit are excluded.
    """
    labelled = examples.filter(col("label").isNotNull())
    counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(limit.labels)
    )
    rates = {
        label: min(1.0, limit.rows / len(counts) / count) for label, count in counts
    }
    rate = coalesce(
        *(when(col("label") == label, fraction) for label, fraction in rates.items()),
        lit(0.0)
    )
    hash_fraction = (
        pmod(xxhash64(text_or_empty()), _SAMPLING_HASH_RANGE) / _SAMPLING_HASH_RANGE
    )
    # The first predicate needs no label, so Spark pushes it below a join that supplies the labels.
    sampled = labelled.filter(
        (hash_fraction < max(rates.values(), default=0.0))
        & (hash_fraction < rate)
        & (octet_length(text_or_empty()) <= limit.text_bytes // 16)
    ).select(
        hash_fraction.alias("draw"),
        valid_utf8_text().alias("text"),
        "label",
        try_divide(lit(1.0), rate).alias("weight"),
    )
    sort_cols = ["draw", "label"]
    cumulative_bytes = F.sum(octet_length("text")).over(Window.orderBy(*sort_cols))
    return (
        sampled.distinct()
        .orderBy(*sort_cols)
        .limit(limit.rows)
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= limit.text_bytes)
        .select("text", "label", "weight")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, params: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update to each parameter array, using learning rate ``rate``."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
