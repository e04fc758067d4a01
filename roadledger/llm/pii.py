"""Detect and mask personally identifiable information (PII).

Regular expressions detect fixed-format PII. A semi-Markov conditional random field (CRF) then scans
the full text for what they miss: names, street addresses, account numbers, credentials, local phone
numbers and obfuscated email addresses. It predicts span boundaries and kinds jointly.
"""

from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from roadledger.llm.batches import map_texts
from roadledger.llm.fitting import SampleLimit, sample_training_data
from roadledger.llm.pii_examples import generate_synthetic_examples
from roadledger.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from roadledger.llm.semi_crf import TrainingBatch, SemiCrf
from roadledger.llm.span_features import FEATURE_BITS, CandidateSpans, Tokens

PII_KINDS = (*PATTERN_KINDS, "name", "address", "account", "secret")

_SNIPPETS_PER_BATCH = 64
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        dict(kind=pa.string(), start=pa.int32(), end=pa.int32(), by_pattern=pa.bool_())
    )
)


class PiiModel(NamedTuple):
    """A fitted semi-Markov CRF whose labels are 1-based indices into ``PII_KINDS``."""

    field: SemiCrf

    @classmethod
    def from_annotations(
        cls, snippets: Iterable[tuple[str, Sequence[Span]]], epochs: int = 3
    ) -> "PiiModel":
        """Fit on sentence-length texts and their spans. If spans overlap, the first is used."""
        training_batches = filter(
            None, map(_build_training_batch, batched(snippets, _SNIPPETS_PER_BATCH))
        )
        return cls(
            SemiCrf.fit(
                list(training_batches), 1 << FEATURE_BITS, len(PII_KINDS), epochs
            )
        )

    def predicted(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans predicted for each text by the CRF alone."""
        tokens = Tokens(texts)
        predictions = [[] for _ in texts]
        for end_token, start_token, label in self.field.decode(tokens.candidates()):
            start = int(tokens.starts[start_token])
            end = int(tokens.ends[end_token - 1])
            text_index = np.searchsorted(tokens.offsets, start, "right") - 1
            offset = int(tokens.offsets[text_index])
            predictions[text_index].append(
                Span(PII_KINDS[label - 1], start - offset, end - offset)
            )
        return predictions

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's pattern matches, plus any predicted spans they do not fully cover."""
        texts, rows = texts.to_pylist(), []
        for text, predicted in zip(texts, self.predicted(texts)):
            pattern_spans, covered = find_pattern_spans(text), bytearray(len(text))
            for _, start, end in pattern_spans:
                covered[start:end] = b"\1" * (end - start)
            model_spans = [
                span for span in predicted if not all(covered[span.start : span.end])
            ]
            all_spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in model_spans
            ]
            rows.append(
                sorted(all_spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))
            )
        return pa.array(rows, _SPANS_ARROW_TYPE)

    def masked(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII spans replaced by tags."""
        return pa.array(
            map(_mask_spans, texts.to_pylist(), self.spans(texts).to_pylist()),
            pa.string(),
        )


def fit_pii_model(
    docs: DataFrame,
    sample_limit: SampleLimit = SampleLimit(rows=1000, text_bytes=8 << 20),
    snippets: int = 6000,
) -> PiiModel:
    """Fit on synthetic PII inserted into an unlabelled sample of ``docs``, up to ``sample_limit``.

    Training is deterministic for the same documents. If there are none, only synthetic data is used.
    """
    sample = sample_training_data(
        docs.select("text", lit(0).alias("label")), sample_limit
    )
    texts = sample.toArrow()["text"].to_pylist()
    return PiiModel.from_annotations(generate_synthetic_examples(texts, snippets))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column of structs with ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted in ``PII_KINDS`` order,
    then by start, and may overlap. Null or empty text has no spans.
    """
    return docs.withColumn("spans", map_texts(model.spans, _SPANS_SCHEMA))


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``. Nulls are preserved."""
    masked_text = map_texts(model.masked, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), masked_text))


def _mask_spans(text: str, spans: list[dict]) -> str:
    """Replace spans with tags, merging overlapping spans under the tag of the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _build_training_batch(
    snippets: Sequence[tuple[str, Sequence[Span]]],
) -> TrainingBatch | None:
    """Build a batch of labelled candidate spans, or return ``None`` if there are no candidates."""
    tokens = Tokens([text for text, _ in snippets])
    if not (candidate_chunks := list(tokens.candidates())):
        return None
    start_tokens, lengths, features = map(np.concatenate, zip(*candidate_chunks))
    starts = tokens.starts[start_tokens]
    ends = tokens.ends[start_tokens + lengths - 1]
    labels = np.zeros(len(start_tokens), int)
    covered = np.zeros(tokens.offsets[-1], bool)
    for offset, (_, spans) in zip(tokens.offsets, snippets):
        for kind, start, end in spans:
            if not covered[offset + start : offset + end].any():
                covered[offset + start : offset + end] = True
                labels[(starts == offset + start) & (ends == offset + end)] = (
                    PII_KINDS.index(kind) + 1
                )
    sequence_offsets = np.searchsorted(tokens.starts, tokens.offsets)
    sequence_indices = np.searchsorted(sequence_offsets, start_tokens, "right") - 1
    candidates = CandidateSpans(
        start_tokens - sequence_offsets[sequence_indices], lengths, features
    )
    return TrainingBatch(
        candidates, sequence_indices, labels, int(np.diff(sequence_offsets).max())
    )
