"""Benchmark decontamination by exact or fuzzy matching of benchmark items and their passages.

A pattern that allows ``k`` edits is split into ``k + 1`` pieces, at least one of which must match
exactly. An Aho-Corasick automaton finds all pieces in one pass, and only the window around each hit
is verified with Myers' bit-parallel edit distance. No match within the edit budget is missed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    concat,
    flatten,
    sha2,
    size,
    sort_array,
    struct,
)

from roadledger.llm.batches import map_texts, valid_utf8_text
from roadledger.llm.corpus import unique_column_name, text_or_empty
from roadledger.llm.edit_distance import substring_distance
from roadledger.operators.joins import skew_join
from roadledger.operators.sizing import broadcast_if_small
from roadledger.storage import materialise

# Edits allowed per character of a benchmark item.
ERROR_RATE = 0.08
# Word n-gram length that indicates contamination. Shorter n-grams also occur in unrelated texts.
PASSAGE_WORDS = 13
# Characters of items and passages per search block. A block's automaton takes about 100 MB.
BLOCK_CHARACTERS = 1_000_000

# Longer tokens count as several words, so that text written without spaces also yields passages.
_WORD_PATTERN = re.compile(r"\S{1,24}")
_LEAKS_SCHEMA = "array<struct<item_id: bigint, distance: int>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])
)


def normalise(text: str) -> str:
    """Case-fold ``text`` and collapse whitespace for comparison."""
    return " ".join(text.casefold().split())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add a ``leaks`` column: a sorted array of each matched ``item_id`` and its edit ``distance``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. An item matches if the document contains
    its full text or any passage of ``PASSAGE_WORDS`` words. After ``normalise``, the allowed edits
    are ``error_rate`` times the pattern length, rounded down. ``distance`` refers to the full item
    if it matches, and otherwise to its closest passage. Null and blank items never match, and
    duplicate items are reported once.

    If the benchmark fits in one block, the documents are not shuffled. Each additional block takes
    another pass over the documents, from which only the matches are materialised.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    broadcast = docs.sparkSession.sparkContext.broadcast
    *earlier_block_leaks, last_block_leaks = (
        map_texts(_BenchmarkMatcher(broadcast(block), error_rate).leaks, _LEAKS_SCHEMA)
        for block in _iter_benchmark_blocks(benchmark, block_characters)
    )
    if not earlier_block_leaks:
        return docs.withColumn("leaks", _sort_distinct_leaks(last_block_leaks))

    digest_col = unique_column_name(docs, "digest")
    hits_col = unique_column_name(docs, "found")
    hashed_docs = docs.withColumn(digest_col, sha2(text_or_empty(), 256))
    block_dfs = (
        hashed_docs.select(digest_col, leaks.alias(hits_col))
        for leaks in earlier_block_leaks
    )
    hits = (
        reduce(DataFrame.union, block_dfs)
        .filter(size(hits_col) > 0)
        .groupBy(digest_col)
    )
    hits = materialise(
        hits.agg(flatten(collect_set(hits_col)).alias(hits_col)), "leaks"
    )
    joined = skew_join(hashed_docs, broadcast_if_small(hits), [digest_col], "left")
    leaks = concat(coalesce(hits_col, array()), last_block_leaks)
    return joined.withColumn("leaks", _sort_distinct_leaks(leaks)).drop(
        digest_col, hits_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a match, leaving the other rows unchanged."""
    with_leaks = find_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, error_rate
    )
    return with_leaks.filter(size("leaks") == 0).select("row.*")


def _sort_distinct_leaks(leaks: Column) -> Column:
    return sort_array(array_distinct(leaks))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[tuple[int, str]]]:
    """Yield the normalised items in one or more blocks, holding only one in memory at a time."""
    items = benchmark.select("item_id", valid_utf8_text()).distinct()
    block, block_size = [], 0
    for item_id, text in items.toLocalIterator():
        if text := normalise(text):
            item_size = len(text) + sum(map(len, _extract_passages(text)))
            if block and block_size + item_size > block_characters:
                yield block
                block, block_size = [], 0
            block.append((item_id, text))
            block_size += item_size
    yield block


def _extract_passages(text: str) -> set[str]:
    """Return all n-grams of ``PASSAGE_WORDS`` words, excluding the full text itself."""
    words = list(_WORD_PATTERN.finditer(text))
    ngram_bounds = zip(words, words[PASSAGE_WORDS - 1 :])
    return {text[first.start() : last.end()] for first, last in ngram_bounds} - {text}


def _split_ranges(length: int, num_ranges: int) -> Iterator[tuple[int, int]]:
    return pairwise(length * i // num_ranges for i in range(num_ranges + 1))


class _SearchPattern:
    """A benchmark item or passage with its edit budget. ``item`` is the item's index in its block."""

    def __init__(self, item_index: int, text: str, error_rate: float):
        self.item = item_index
        self.text = text
        self.budget = int(error_rate * len(text))

    def pieces(self) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """Yield each piece's bounds and context strings, one of which must occur near a valid hit.

        Pieces are grouped in pairs, with one triple if their count is odd. There are fewer edits
        than pieces, so by the pigeonhole principle the same holds in some group. In that group one
        piece matches exactly and another has at most one edit, so half of it matches exactly.
        """
        spans = list(_split_ranges(len(self.text), self.budget + 1))
        for group_start, group_end in _split_ranges(
            len(spans), max(len(spans) // 2, 1)
        ):
            group = spans[group_start:group_end]
            for span in group:
                others = (self.text[slice(*other)] for other in group if other != span)
                halves = (
                    other[slice(*half)]
                    for other in others
                    for half in _split_ranges(len(other), 2)
                )
                yield *span, tuple(halves) or ("",)

    @cached_property
    def _half_pieces(self) -> list[str]:
        return [
            self.text[start:end]
            for start, end in _split_ranges(len(self.text), 2 * self.budget + 2)
        ]

    def distance(self, window: str) -> int:
        """Return the minimum edit distance to a substring of ``window``; exact only within budget."""
        if self.text in window:
            return 0
        # Each edit breaks at most one piece, so this count cheaply rejects most false positives.
        num_missing = 0
        for piece in self._half_pieces:
            num_missing += piece not in window
            if num_missing > self.budget:
                return num_missing
        return substring_distance(self.text, window)


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items. Each task builds the automaton once."""

    def __init__(self, block: Broadcast, error_rate: float):
        self._block, self._error_rate = block, error_rate

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map each piece to its patterns and how far a match can extend before and after its end."""
        entries_by_piece = defaultdict(list)
        for item_index, (_, item_text) in enumerate(self._block.value):
            for text in (item_text, *_extract_passages(item_text)):
                pattern = _SearchPattern(item_index, text, self._error_rate)
                extents = {}
                for start, end, contexts in pattern.pieces():
                    key = text[start:end], contexts
                    _, after = extents.get(key, (0, len(text) - end + pattern.budget))
                    extents[key] = end + pattern.budget, after
                for (piece, contexts), extent in extents.items():
                    entries_by_piece[piece].append((pattern, contexts, *extent))
        automaton = ahocorasick.Automaton()
        for piece, entries in entries_by_piece.items():
            automaton.add_word(piece, tuple(entries))
        automaton.make_automaton()
        return automaton

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the matched item ids and their edit distances for each text."""
        matches = [list(self._search(normalise(text))) for text in texts.to_pylist()]
        return pa.array(matches, _LEAKS_ARROW_TYPE)

    def _stretches(self, text: str) -> dict[_SearchPattern, list[tuple[int, int]]]:
        """Return the candidate windows in ``text`` for each pattern, merging overlaps."""
        windows_by_pattern = defaultdict(list)
        for hit_end, entries in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            for pattern, contexts, before, after in entries:
                start = max(hit_end + 1 - before, 0)
                end = hit_end + 1 + after
                if not any(map(text[start:end].__contains__, contexts)):
                    continue
                windows = windows_by_pattern[pattern]
                while windows and start <= windows[-1][1]:
                    prev_start, prev_end = windows.pop()
                    start = min(start, prev_start)
                    end = max(end, prev_end)
                windows.append((start, end))
        return windows_by_pattern

    def _search(self, text: str) -> Iterator[tuple[int, int]]:
        items = self._block.value
        matches = defaultdict(list)
        for pattern, windows in self._stretches(text).items():
            distance = min(pattern.distance(text[start:end]) for start, end in windows)
            if distance <= pattern.budget:
                is_passage = pattern.text != items[pattern.item][1]
                matches[pattern.item].append((is_passage, distance))
        for item_index, item_matches in matches.items():
            yield items[item_index][0], min(item_matches)[1]
