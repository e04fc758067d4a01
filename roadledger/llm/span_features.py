"""Candidate span generation and span-level feature extraction.

A token is a run of letters and digits, or any other single non-space character. A candidate has up
to ``MAX_TOKENS`` tokens on one line and contains an *anchor*: a digit, an at sign, the word "dot",
a capitalised or upper-case word that follows another, a token long enough to be a secret key, or
the word after one of the ``CUE_WORDS``. Every position is scanned, but plain prose yields few
candidates.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from roadledger.llm.batches import sizes_to_offsets, code_points, combine
from roadledger.llm.pii_patterns import LUHN_DOUBLED

MAX_TOKENS = 16
FEATURE_BITS = 18
# Words that often precede a name or credential, which may itself look like an ordinary word.
CUE_WORDS = (
    "bearer dear dr herr key madame mr mrs ms name password secret token".split()
)
_KEY_CHARACTERS = 20
# Features are extracted for this many start tokens at a time.
_STARTS_PER_BATCH = 4096
_CONTEXT_TOKENS = 4

_SPACE, _MARK, _SMALL, _CAPITAL, _DIGIT = range(5)
# A symbol's outline (coarse shape) is its code point, so other tokens use values beyond Unicode.
_WORD, _NUMBER, _MIXED = range(0x110000, 0x110003)
_LINE_FEED = ord("\n")


def _classify_character(character: str) -> int:
    if "0" <= character <= "9":
        return _DIGIT
    if character.isalnum():
        return _CAPITAL if character.isupper() else _SMALL
    return _SPACE if character.isspace() and character != "\n" else _MARK


_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
)
_LETTER_HASHES = combine(
    np.array([ord(chr(code).lower()[0]) for code in range(0x10000)]), 1
).astype(np.uint32) * (_CHARACTER_CLASSES != _SPACE)


def _hash_words(codes: np.ndarray, starts: Sequence[int]) -> np.ndarray:
    """Compute a fast hash per token, ignoring case and the order of characters after the first."""
    char_hashes = _LETTER_HASHES.take(codes, mode="clip")
    return (
        np.add.reduceat(char_hashes, starts, dtype=np.uint32)
        + 100 * char_hashes[starts]
    )


def _is_in_word_list(hashes: np.ndarray, words: Sequence[str]) -> np.ndarray:
    starts = sizes_to_offsets([len(word) for word in words])[:-1]
    return np.isin(hashes, _hash_words(code_points("".join(words)), starts))


class CandidateSpans(NamedTuple):
    """A batch of spans, each with a ``first`` token, a ``length`` in tokens and ``features``."""

    first: np.ndarray
    length: np.ndarray
    features: np.ndarray


class Tokens:
    """The tokens of a batch of texts, concatenated with newline padding.

    ``starts`` and ``ends`` are token positions in the concatenation, and ``offsets`` are text
    positions. The padding is wide enough that no span feature depends on an adjacent text.
    """

    def __init__(self, texts: Sequence[str]):
        padding = "\n" * (_CONTEXT_TOKENS + 1)
        codes = code_points(padding.join(["", *texts, "\n" * MAX_TOKENS]))
        self.offsets = sizes_to_offsets(
            [len(text) + len(padding) for text in texts]
        ) + len(padding)

        classes = _CHARACTER_CLASSES.take(codes, mode="clip")
        in_word = classes >= _SMALL
        is_symbol = classes == _MARK
        self.starts = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
        self.ends = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1
        sizes = self.ends - self.starts
        first_class = classes[self.starts]

        self._codes, self._words = codes, _hash_words(codes, self.starts)
        self._glued = self.starts == np.roll(self.ends, 1)
        digit_positions = np.flatnonzero(classes == _DIGIT)
        digits = self._per_token(digit_positions)
        capitals = self._per_token(np.flatnonzero(classes == _CAPITAL))
        capitalised = (first_class == _CAPITAL) & (capitals == 1) & (digits == 0)

        cases = np.select(
            [capitals == 0, sizes == 1, capitalised, capitals == sizes], range(4), 4
        )
        type_masks = [first_class == _MARK, digits == 0, digits == sizes]
        self._outlines = np.select(
            type_masks, [codes[self.starts].astype(int), _WORD, _NUMBER], _MIXED
        )
        subtypes = np.select(
            type_masks, [0, cases, np.minimum(sizes, 20)], np.minimum(sizes // 5, 4)
        )
        self._shapes = 32 * self._outlines + subtypes

        self._digits_before = sizes_to_offsets(digits)
        self._plain_words_before = sizes_to_offsets(self._shapes == 32 * _WORD)
        self._gaps_before = sizes_to_offsets(~self._glued)
        values = np.append(codes[digit_positions].astype(int) - ord("0"), [0, 0, 0])
        doubled = np.take(LUHN_DOUBLED, values)
        odd = np.arange(len(values)) % 2
        self._luhn_before = np.array(
            [
                sizes_to_offsets(np.where(odd == parity, doubled, values))
                for parity in (0, 1)
            ]
        )
        exceeds_octet = digits > 3
        i = self._digits_before[:-1][digits == 3]
        exceeds_octet[digits == 3] = (
            100 * values[i] + 10 * values[i + 1] + values[i + 2] > 255
        )
        self._large_before = sizes_to_offsets(exceeds_octet)

        is_honorific = (
            capitalised & (sizes <= 4) & np.roll(self._outlines == ord("."), -1)
        )
        is_upper = (capitals == sizes) & (sizes > 1)
        self._anchors = (
            (digits > 0)
            | (self._outlines == ord("@"))
            | _is_in_word_list(self._words, ["dot"])
            | capitalised & (np.roll(capitalised, 1) | np.roll(is_honorific, 2))
            | is_upper & np.roll(is_upper, 1)
            | (sizes >= _KEY_CHARACTERS)
            | self._announced()
        )

    def _announced(self) -> np.ndarray:
        """Flag the words that follow a cue word, allowing a few symbols or "is" in between."""
        is_word = self._outlines >= _WORD
        is_connector = ~is_word & (self._outlines != _LINE_FEED) | _is_in_word_list(
            self._words, ["is"]
        )
        follows_cue = np.roll(_is_in_word_list(self._words, CUE_WORDS), 1)
        for _ in range(_CONTEXT_TOKENS - 1):
            follows_cue |= np.roll(follows_cue & is_connector, 1)
        return follows_cue & is_word

    def _per_token(self, positions: np.ndarray) -> np.ndarray:
        token_indices = np.searchsorted(self.starts, positions, "right") - 1
        return np.bincount(token_indices, minlength=len(self.starts))

    def candidates(self) -> Iterator[CandidateSpans]:
        """Yield all candidate spans in batches of bounded size."""
        anchors_before = sizes_to_offsets(self._anchors)
        lines_before = sizes_to_offsets(self._outlines == _LINE_FEED)
        can_end = self._outlines >= _WORD
        can_start = (
            can_end | (self._outlines == ord("+")) | (self._outlines == ord("("))
        )
        anchor_in_window = anchors_before[MAX_TOKENS:] > anchors_before[:-MAX_TOKENS]
        span_starts = np.flatnonzero(
            anchor_in_window & can_start[: len(anchor_in_window)]
        )
        for offset in range(0, len(span_starts), _STARTS_PER_BATCH):
            first = span_starts[offset : offset + _STARTS_PER_BATCH, None]
            window = first + np.arange(MAX_TOKENS)
            rows, cols = np.nonzero(
                can_end[window]
                & (anchors_before[window + 1] > anchors_before[first])
                & (lines_before[window + 1] == lines_before[first])
            )
            spacing = self._glued[window] & (window > first)
            outline, shape = (
                np.cumsum(combine(shape_ids[window], spacing, window - first), axis=1)[
                    rows, cols
                ]
                for shape_ids in (self._outlines, self._shapes)
            )
            features = self._features(
                first[rows, 0], window[rows, cols], outline, shape
            )
            yield CandidateSpans(first[rows, 0], cols + 1, features)

    def _features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        outline: np.ndarray,
        shape: np.ndarray,
    ) -> np.ndarray:
        """Return hashed span features, given each span's coarse ``outline`` and finer ``shape``."""

        def count_in_span(prefix_sums: np.ndarray) -> np.ndarray:
            return prefix_sums[last + 1] - prefix_sums[first]

        width = last - first
        digits = count_in_span(self._digits_before)
        low = self._digits_before[first]
        high = self._digits_before[last + 1]
        luhn_valid = (
            self._luhn_before[high % 2, high] - self._luhn_before[high % 2, low]
        ) % 10 == 0
        lower_words = count_in_span(self._plain_words_before)
        gaps = count_in_span(self._gaps_before)
        length_bucket = np.minimum((self.ends[last] - self.starts[first]) // 4, 16)
        left = self._glued[first] * combine(
            self._outlines[first - 1], self._glued[first - 1]
        )
        right = self._glued[last + 1] * combine(
            self._outlines[last + 1], self._glued[last + 2]
        )
        # The cue is the nearest word before the span on its line, as in 'password = "...'.
        cue = first - 1
        for _ in range(_CONTEXT_TOKENS - 1):
            cue = cue - (
                (self._outlines[cue] < _WORD) & (self._outlines[cue] != _LINE_FEED)
            )
        # Only the prefix distinguishes an all-letter secret key from a long word.
        prefix = combine(*(self._codes[self.starts[first] + i] for i in range(4)))
        templates = [
            (width,),
            (shape,),
            (outline,),
            (outline, left, right),
            (outline, count_in_span(self._large_before) > 0),
            (np.minimum(digits, 24), luhn_valid & (digits > 12), lower_words > 0),
            (length_bucket, np.minimum(width, 4), self._outlines[first]),
            (np.minimum(lower_words, 4), np.minimum(gaps, 4), digits > 0),
            (self._words[first] == self._words[first + 1], self._shapes[first]),
            (
                prefix * (self.ends[first] - self.starts[first] >= _KEY_CHARACTERS),
                width,
            ),
            (self._words[first],),
            (self._words[last],),
            (self._words[np.minimum(first + 1, last)],),
            (self._words[np.maximum(last - 1, first)],),
            (self._shapes[first], left, self._outlines[first - 1] == _NUMBER),
            (self._shapes[last], right, self._outlines[last + 1] == _NUMBER),
            (self._words[cue], self._outlines[first]),
            (self._words[cue], shape),
            (self._words[cue], self._words[cue - 1]),
        ]
        hashes = [
            combine(template_id, *parts)
            for template_id, parts in enumerate(templates, 1)
        ]
        return (np.stack(hashes, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(
            np.int32
        )
