"""Document language identification with a byte-level recurrent network.

The bidirectional network processes a text in windows and predicts language probabilities for every
byte. A document's probabilities are the mean over all its bytes, so they also reflect its mix of
languages. Windows from many documents are batched together, which makes the network fast in numpy.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from roadledger.llm.batches import map_texts, concat_ranges, utf8_bytes
from roadledger.llm.corpus import unique_column_name, with_struct_fields
from roadledger.llm.fitting import Adam, SampleLimit, sample_training_data
from roadledger.llm.gru import BiGru

UNDETERMINED = "und"
WINDOW_BYTES = 96
# Windows per batch, sized so that their hidden states stay in the CPU cache.
_INFERENCE_BATCH_SIZE = 768
_TRAINING_BATCH_SIZE = 48
_MIN_HIDDEN_UNITS = 8
# Pads a window past the end of its text.
_PAD_SYMBOL = 256
_PREDICTION_SCHEMA = "lang_pred string, score double"


class LanguageModel(NamedTuple):
    """A network and the language that corresponds to each of its output labels."""

    languages: tuple[str, ...]
    network: BiGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros if empty."""
        data, offsets = utf8_bytes(texts)
        sizes = np.diff(offsets)
        window_counts = -(-sizes // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            symbols = _build_byte_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            byte_probs = self.network.probabilities(symbols)
            byte_probs *= (symbols != _PAD_SYMBOL)[:, None]
            np.add.at(totals, text_indices[batch], byte_probs.sum(axis=0).T)
        return totals / np.maximum(sizes, 1)[:, None]

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        probs = self.probabilities(texts)
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        is_determined = np.array(pc.match_substring_regex(texts, r"\pL")) & (
            predictions != UNDETERMINED
        )
        languages = pa.array(
            np.where(is_determined, predictions, UNDETERMINED), pa.string()
        )
        # Round the scores, since the last digits depend on how the windows were batched.
        scores = pa.array(np.where(is_determined, probs.max(axis=1).round(4), 0.0))
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(rows=2000, text_bytes=16 << 20),
    units_per_language: int = 2,
    steps: int = 300,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a sample of ``docs`` within ``limit``.

    Rows with no language label or no letters are ignored. If no rows remain, the model predicts
    ``und`` for every text. Training is deterministic for the same documents.
    """
    examples = docs.filter(_has_letter()).select("text", col("lang").alias("label"))
    sample = sample_training_data(examples, limit).toArrow()
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(0)
    units = max(units_per_language * len(languages), _MIN_HIDDEN_UNITS)
    network = BiGru.untrained(_PAD_SYMBOL + 1, units, max(len(languages), 1), rng)
    if len(languages) > 1:
        _train(network, sample["text"].combine_chunks(), labels, steps, rng)
    return LanguageModel(tuple(map(str, languages)) or (UNDETERMINED,), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``. Texts with no letters get ``und`` and 0."""
    return with_struct_fields(
        docs, map_texts(model.verdicts, _PREDICTION_SCHEMA), "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, that reach ``min_score`` in one of ``languages`` (default: any).

    A model trained on no languages cannot classify texts. In that case, unless specific
    ``languages`` are requested, only texts with no letters are dropped.
    """
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    if not languages and not allowed_languages:
        return docs.filter(_has_letter())
    pred_col = unique_column_name(docs, "verdict")
    is_accepted = col(pred_col)["lang_pred"].isin(allowed_languages) & (
        col(pred_col)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_col, map_texts(model.verdicts, _PREDICTION_SCHEMA))
        .filter(is_accepted)
        .drop(pred_col)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\pL")


def _build_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return byte windows of shape (position, batch) from ``starts``, padded past ``ends``."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(_PAD_SYMBOL)
    )


def _train(
    network: BiGru,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Fit ``network`` on random windows, truncating some so that it also learns short texts."""
    data, offsets = utf8_bytes(texts)
    sampling_weights = 1 / np.bincount(labels)[labels]
    optimiser = Adam(network)
    for step in range(steps):
        batch = rng.choice(
            len(labels),
            _TRAINING_BATCH_SIZE,
            p=sampling_weights / sampling_weights.sum(),
        )
        lengths = np.minimum(
            rng.integers(8, 3 * WINDOW_BYTES, len(batch)), WINDOW_BYTES
        )
        lengths = np.minimum(lengths, offsets[batch + 1] - offsets[batch])
        starts = rng.integers(
            offsets[batch], offsets[batch + 1] - lengths, endpoint=True
        )
        symbols = _build_byte_windows(data, starts, starts + lengths)
        loss_weights = ((symbols != _PAD_SYMBOL) / lengths / len(batch)).astype(
            np.float32
        )
        gradients = network.gradients(symbols, labels[batch], loss_weights)
        norm = sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
        clipped = [gradient / max(norm, 1.0) for gradient in gradients]
        optimiser.step(clipped, rate=0.04 * (1 - step / steps))
