"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadledger.llm.batches import (
    Words,
    sizes_to_offsets,
    combine,
    concat_ranges,
    sorted_distinct,
)

# Number of entries per chunk of the incidence matrix used to intersect n-gram sets.
_MATRIX_ENTRIES = 1 << 22


class Banding(NamedTuple):
    """LSH banding: texts are candidates if all ``rows`` hashes match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the longest bands that reach ``recall``, to minimise false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signed bucket hash per text and band, given the output of ``hash_ngrams``."""
        values = ngrams.astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit values.
        factors = combine(np.arange(self.bands * self.rows), 1).astype(
            np.uint32
        ) | np.uint32(1)
        signatures = np.array(
            [np.minimum.reduceat(values * factor, offsets[:-1]) for factor in factors]
        )
        by_row = signatures.reshape(self.rows, self.bands, -1)
        return combine(np.arange(self.bands)[:, None], *by_row).view(np.int64).T


def hash_ngrams(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams, and the offsets that delimit each text.

    Words are split on whitespace and lowercased. A too-short or empty text yields one n-gram.
    """
    words = Words.of(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that no n-gram crosses into the next one.
    starts = sizes_to_offsets(word_counts + ngram_size)
    padded = np.zeros(starts[-1] + ngram_size, np.uint64)
    padded[np.arange(len(words.codes)) + ngram_size * words.owners] = words.hashes()
    ngrams = combine(
        *(padded[offset : offset + starts[-1]] for offset in range(ngram_size))
    )
    ngram_counts = np.maximum(word_counts - ngram_size + 1, 1)
    return ngrams[concat_ranges(starts[:-1], ngram_counts)], sizes_to_offsets(
        ngram_counts
    )


def build_ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the distinct n-gram hashes of each text."""
    ngrams, offsets = hash_ngrams(texts, ngram_size)
    return [
        sorted_distinct(text_ngrams) for text_ngrams in np.split(ngrams, offsets[1:-1])
    ]


def find_similar_sets(
    sets: Sequence[np.ndarray], sides: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices and the exact Jaccard similarity of each pair that meets ``threshold``.

    If any value in ``sides`` is true, only pairs from opposite sides are compared.
    """
    sizes = np.array([len(ngram_set) for ngram_set in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    equals_previous = np.concatenate([[False], ngrams[1:] == ngrams[:-1]])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    # Prune sets whose overlap with all other sets combined is too small to reach the threshold.
    is_candidate = (
        np.bincount(set_indices[is_shared], minlength=len(sets)) / sizes >= threshold
    )
    left = np.flatnonzero(is_candidate & ~sides)
    right = np.flatnonzero(is_candidate & sides) if sides.any() else left

    keep_mask = is_shared & is_candidate[set_indices]
    ngrams = ngrams[keep_mask]
    set_indices = set_indices[keep_mask]
    columns = np.cumsum(ngrams != np.roll(ngrams, 1))
    intersections = np.zeros((len(left), len(right)))
    chunk_width = max(_MATRIX_ENTRIES // len(sets), 1)
    for chunk_start in (
        range(0, columns[-1] + 1, chunk_width) if intersections.size else ()
    ):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_width])
        )
        incidence = np.zeros(
            (len(sets), min(chunk_width, columns[-1] + 1 - chunk_start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - chunk_start] = 1
        intersections += incidence[left] @ incidence[right].T
    jaccard = intersections / (sizes[left, None] + sizes[right] - intersections)
    is_similar = jaccard >= threshold
    left_matches, right_matches = np.nonzero(
        is_similar if sides.any() else np.triu(is_similar, 1)
    )
    return (
        left[left_matches],
        right[right_matches],
        jaccard[left_matches, right_matches],
    )
