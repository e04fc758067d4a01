"""Line-level deduplication of exact and near-duplicate lines across a corpus.

Near duplicates are found with a partition-based edit similarity join, following Li et al.,
"Pass-Join" (2011). To allow ``k`` edits, a line is indexed under ``k + 1`` segments, at least one
of which must be unchanged. Each line probes the index with the few substrings its length allows.
Lines that share an index *bucket* are then compared by banded edit distance.

A one-word change can take any number of edits, but it leaves half of the line's words unchanged.
Lines that share a half are compared by their *gaps*: the words before and after each position
where a word could have changed.

The join shuffles only hashes. Text is fetched for candidate lines only, and no pairs are emitted:
verification of a line stops at its first match with an earlier line.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    replace,
    reverse,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    udf,
    when,
    xxhash64,
)

from roadledger.llm.batches import (
    sizes_to_offsets,
    code_points,
    combine,
    map_batches,
    iter_text_slices,
)
from roadledger.llm.corpus import doc_sort_key, unique_column_name, text_or_empty
from roadledger.llm.edit_distance import banded_distance, common_prefix_length
from roadledger.operators.joins import skew_join
from roadledger.operators.sizing import broadcast_if_small, materialise_compacted
from roadledger.storage import materialise

MAX_EDITS = 2
# A few edits can change the meaning of shorter lines, so those must match exactly.
MIN_NEAR_LENGTH = 24
# With at least this many words, one word is no larger a fraction of a line than those edits can be.
MIN_REWORDED_WORDS = 12
# Buckets are split into blocks of about this many lines and characters, compared two at a time.
BLOCK_LINES = 1024
BLOCK_CHARACTERS = 1 << 20

_LINE_KEY_COLUMNS = ["handle", "check"]
# Half sizes are rounded to a multiple of this many words, so adding a word rarely changes them.
_HALF_STEP = 4


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_LENGTH,
    *,
    min_reworded_words: int = MIN_REWORDED_WORDS,
    count_as: str | None = None,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Remove duplicate lines from ``text``, optionally counting them in the column ``count_as``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then position. A line is
    removed if it equals an earlier line, or if both have at least ``min_near_length`` characters
    and are within ``max_edits`` edits, even if the earlier line is itself removed. If both also
    have at least ``min_reworded_words`` words (split on every space), they may instead differ by
    one replaced, inserted or deleted word of any length. Blank lines and null texts are preserved.
    Texts that share an id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result.
    """
    lines = _explode_lines(docs)
    with_word_counts = lines.withColumn("words", _word_count())
    hashed = with_word_counts.select(
        "place", *_line_hashes(col("line")), _half_hashes(min_reworded_words)
    )
    hashed = materialise(hashed, "lines")
    occurrences = hashed.drop("halves")
    half_buckets = hashed.select("handle", explode("halves").alias("bucket"))
    # Counting characters scans the line; checking the byte length first usually avoids that.
    is_long_by_bytes = octet_length("line") >= 4 * min_near_length
    is_long = is_long_by_bytes | (F.length("line") >= min_near_length)
    near_duplicates = _find_near_duplicate_lines(
        lines.filter(is_long), half_buckets, max_edits, block_lines
    )
    # A null place sorts first, so every real occurrence of a near duplicate is removed.
    sentinels = near_duplicates.withColumn("place", lit(None))
    sort_key = struct("place")
    duplicates = (
        occurrences.unionByName(sentinels)
        .groupBy(_LINE_KEY_COLUMNS)
        .agg(F.min(sort_key).alias("first"), count("*").alias("claims"))
        .filter(col("claims") > 1)
    )
    doc_col = unique_column_name(docs, "_doc")
    removed_col = unique_column_name(docs, "_removed")
    removals = (
        skew_join(occurrences, duplicates, _LINE_KEY_COLUMNS)
        .filter(sort_key != col("first"))
        .groupBy(col("place.doc").alias(doc_col))
        .agg(collect_set("place.position").alias(removed_col))
    )
    removals = broadcast_if_small(materialise_compacted(removals, "line-removals"))
    text = when(col(removed_col).isNull(), col("text")).otherwise(
        _remove_lines_at(col(removed_col))
    )
    count_columns = (
        {count_as: coalesce(array_size(removed_col), lit(0)).cast("long")}
        if count_as
        else {}
    )
    return (
        skew_join(
            docs.withColumn(doc_col, _document_key()), removals, [doc_col], "left"
        )
        .withColumns({"text": text, **count_columns})
        .drop(doc_col, removed_col)
    )


def _remove_lines_at(positions: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), F.size(lines) - 1), positions)
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    # Binding the split to a lambda argument evaluates it once, wherever Spark moves the expression.
    return transform(array(split("text", "\n")), rebuild_text)[0]


def _document_key() -> Column:
    return doc_sort_key(xxhash64(text_or_empty()).alias("text_hash"))


def _line_hashes(line: Column) -> list[Column]:
    """Return the two hashes that form a line's key. The first alone is enough for routing."""
    return [xxhash64(line).alias("handle"), xxhash64(lit(1), line).alias("check")]


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its document and position in ``place``."""
    texts = docs.select(_document_key().alias("doc"), "text")
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("position", "line")
    )
    is_non_blank = F.ascii("line").between(ord("!"), ord("~")) | col("line").rlike(
        r"(?U)\S"
    )
    return lines.filter(is_non_blank).select(
        struct("doc", "position").alias("place"), "line"
    )


def _find_near_duplicate_lines(
    lines: DataFrame, half_buckets: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Return the key of each near duplicate of a different, earlier line. Keys may repeat."""
    lines = lines.withColumn("handle", xxhash64("line"))
    full_lines = lines.select(
        "handle", lit(0).alias("scope"), col("line").alias("core")
    )
    segment_members = materialise_compacted(
        _find_shared_segment_buckets(full_lines, max_edits), "line-buckets"
    )
    half_members = materialise_compacted(
        _find_shared_half_buckets(half_buckets), "line-halves"
    )
    handles = segment_members.unionByName(half_members).select("handle")
    handles = materialise_compacted(handles.distinct(), "line-handles")
    candidates = skew_join(lines, broadcast_if_small(handles), ["handle"], "left_semi")
    candidates = candidates.groupBy("handle", "line").agg(F.min("place").alias("place"))
    candidates = materialise_compacted(candidates, "met-lines")
    segment_members = _split_template_buckets(
        segment_members, candidates, max_edits, block_lines
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            duplicates = [
                line
                for tile in batch["tile"]
                for line in _match_tile_by_edit_distance(tile.values, max_edits)
            ]
            yield pa.record_batch([pa.array(duplicates, pa.binary())], ["line"])

    edit_matches = map_batches(
        _tiles(segment_members, candidates, block_lines), verify_tiles, "line binary"
    )
    reworded_matches = _find_reworded_lines(half_members, candidates, block_lines)
    return edit_matches.select(*_line_hashes(col("line"))).unionByName(reworded_matches)


def _word_count() -> Column:
    return octet_length("line") - octet_length(replace("line", lit(" "))) + 1


def _half_hashes(min_words: int) -> Column:
    """Hash the prefix and suffix of ``line``, or return null if ``words`` is below ``min_words``.

    The prefix and suffix each hold at most half of the words. They are also hashed at the size
    used for a line with one word fewer, if that size differs.
    """

    def half_size(word_count: Column) -> Column:
        half = floor(word_count / 2)
        return greatest(half - half % _HALF_STEP, lit(min_words // 2)).cast("int")

    def hash_ends(word_count: Column) -> Column:
        texts = (
            call_function("substring_index", "line", lit(" "), n)
            for n in (word_count, -word_count)
        )
        return array(*(xxhash64(lit(side), text) for side, text in enumerate(texts)))

    size = half_size(col("words"))
    shorter_size = half_size(col("words") - 1)
    hashes = when(size == shorter_size, hash_ends(size)).otherwise(
        concat(hash_ends(size), hash_ends(shorter_size))
    )
    return when(col("words") >= min_words, hashes).alias("halves")


def _find_shared_half_buckets(half_buckets: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``handle`` for each half shared by distinct lines."""
    has_multiple_lines = (F.min("handle") < F.max("handle")).alias("several")
    shared_buckets = (
        half_buckets.groupBy("bucket")
        .agg(has_multiple_lines)
        .filter("several")
        .select("bucket")
    )
    shared_buckets = broadcast_if_small(
        materialise_compacted(shared_buckets, "shared-halves")
    )
    return skew_join(half_buckets, shared_buckets, ["bucket"], "left_semi").distinct()


def _find_reworded_lines(
    members: DataFrame, lines: DataFrame, block_lines: int
) -> DataFrame:
    """Return the key of each line that differs by one word from an earlier line in its bucket."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            duplicates = [
                line
                for tile in batch["tile"]
                for line in _match_tile_by_gaps(tile.values)
            ]
            yield pa.record_batch([pa.array(duplicates, pa.binary())], ["line"])

    oversized_buckets = (
        members.groupBy("bucket").count().filter(col("count") > block_lines)
    )
    gap_matches = []
    # Gap hashes are many times larger than their line, so shuffle them only for oversized buckets.
    if not oversized_buckets.isEmpty():
        oversized_members = skew_join(
            members, oversized_buckets, ["bucket"], "left_semi"
        ).select("handle")
        gap_matches.append(
            _find_reworded_by_gap_groups(
                skew_join(lines, oversized_members, ["handle"], "left_semi")
            )
        )
        members = skew_join(members, oversized_buckets, ["bucket"], "left_anti")
    tile_matches = map_batches(
        _tiles(members, lines, block_lines), verify_tiles, "line binary"
    )
    return reduce(
        DataFrame.unionByName,
        gap_matches,
        tile_matches.select(*_line_hashes(col("line"))),
    )


def _match_tile_by_gaps(tile: pa.StructArray) -> Iterator[bytes]:
    """Yield the lines in a tile that share a gap with an earlier line."""
    seen = set()
    for line in tile.field("line").to_pylist():
        gaps = list(zip(*_gap_hashes(line)))
        if not seen.isdisjoint(gaps):
            yield line
        seen.update(gaps)


def _find_reworded_by_gap_groups(lines: DataFrame) -> DataFrame:
    """Given distinct lines, return the key of each that differs by one word from an earlier one.

    Such lines share a gap. Grouping by gap avoids pairwise comparisons, even in large groups.
    """

    def hash_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in iter_text_slices(batch["line"])):
                gaps = [
                    np.array(_gap_hashes(line), np.uint64)
                    for line in chunk["line"].to_pylist()
                ]
                prefix_hashes, suffix_hashes = np.concatenate(gaps, axis=1).view(
                    np.int64
                )
                line_indices = np.repeat(
                    np.arange(len(gaps)), [line_gaps.shape[1] for line_gaps in gaps]
                )
                gap_rows = chunk.drop_columns("line").take(line_indices)
                yield gap_rows.append_column("before", prefix_hashes).append_column(
                    "after", suffix_hashes
                )

    line_ref = struct("place", *_line_hashes(col("line"))).alias("owner")
    keyed_lines = lines.select(line_ref, col("line").cast("binary"))
    schema = f"owner {keyed_lines.schema['owner'].dataType.simpleString()}, before long, after long"
    gap_key = ["before", "after"]
    gaps = materialise_compacted(
        map_batches(keyed_lines, hash_gaps, schema), "line-gaps"
    )
    first_per_gap = gaps.groupBy(gap_key).agg(
        F.min("owner").alias("first"), count("*").alias("lines")
    )
    return (
        skew_join(gaps, first_per_gap.filter(col("lines") > 1), gap_key)
        .filter(col("owner") != col("first"))
        .select("owner.handle", "owner.check")
    )


def _gap_hashes(line: bytes) -> tuple[list[int], list[int]]:
    """Hash the prefix and suffix around each word and each possible insertion point."""

    def cumulative_hashes(words: list[bytes]) -> list[int]:
        hashes = accumulate(
            words, lambda seed, word: xxhash.xxh64_intdigest(word, seed), initial=0
        )
        return list(hashes)

    words = line.split(b" ")
    prefix_hashes = cumulative_hashes(words)
    suffix_hashes = cumulative_hashes(words[::-1])[::-1]
    return prefix_hashes[:-1] + prefix_hashes, suffix_hashes[1:] + suffix_hashes


def _segment_keys(max_edits: int, probing: bool) -> Column:
    """Return bucket keys for the segments of ``core`` or, if ``probing``, all candidate substrings.

    Lines in the same length ``band`` use the same segment size. Among the unchanged segments, some
    segment ``n`` can be assumed to have ``n`` edits before it and the rest after it. Measured from
    the nearer end of the line, it therefore shifts by at most its distance in segments from that end.
    """
    segment_size = floor(col("band") / (max_edits + 1)).cast("int")
    keys = []
    for edits_before in range(max_edits + 1):
        edits_after = max_edits - edits_before
        start = (
            edits_before * segment_size
            if edits_before <= edits_after
            else col("length") - (edits_after + 1) * segment_size
        )
        max_shift = min(edits_before, edits_after) if probing else 0
        for shift in range(-max_shift, max_shift + 1):
            segment = substring("core", start + shift + 1, segment_size)
            keys.append(xxhash64("scope", "band", lit(edits_before), segment))
    return explode(array(*keys)).alias("bucket")


def _find_shared_segment_buckets(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return ``bucket`` and ``handle`` where a probe matches another line's segment in its scope."""
    with_lengths = cores.withColumn("length", F.length("core"))
    own_band, shortest_band = (
        length - length % max(4 * max_edits, 1)
        for length in (col("length"), greatest(col("length") - max_edits, lit(0)))
    )
    index = (
        with_lengths.withColumn("band", own_band)
        .select("handle", _segment_keys(max_edits, probing=False))
        .groupBy("bucket")
        .agg(
            F.min("handle").alias("least"),
            (F.min("handle") < F.max("handle")).alias("several"),
        )
    )
    bands = explode(array_distinct(array(own_band, shortest_band)))
    probes = with_lengths.withColumn("band", bands).select(
        "handle", _segment_keys(max_edits, probing=True)
    )
    # Lines also probe their own segments, so only single-line buckets need their indexed line added.
    return (
        skew_join(probes, index, ["bucket"])
        .filter(col("several") | (col("handle") != col("least")))
        .select("bucket", explode(array("handle", "least")).alias("handle"))
        .distinct()
    )


def _split_template_buckets(
    members: DataFrame, lines: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Split oversized buckets of templated lines by re-bucketing on their variable parts.

    A common prefix and suffix do not affect edit distance. If they cover half of every line in a
    bucket, the join is rerun on the text between them, which is more selective.
    """
    oversized_buckets = (
        members.groupBy("bucket").count().filter(col("count") > block_lines)
    )
    if oversized_buckets.isEmpty():
        return members
    oversized_members = skew_join(
        members, oversized_buckets, ["bucket"], "left_semi"
    ).join(lines, "handle")
    oversized_members = materialise_compacted(oversized_members, "crowded-lines")
    prefix_length_udf = udf(common_prefix_length, "int", useArrow=True)
    line = make_valid_utf8("line")
    length = F.length("line")
    affix_lengths = oversized_members.groupBy("bucket").agg(
        prefix_length_udf(F.min(line), F.max(line)).alias("head"),
        prefix_length_udf(F.min(reverse(line)), F.max(reverse(line))).alias("tail"),
        F.min(length).alias("shortest"),
    )
    prefix_length = col("head")
    suffix_length = least("tail", col("shortest") - col("head"))
    templates = affix_lengths.filter(
        2 * (prefix_length + suffix_length) >= col("shortest")
    )
    templates = materialise_compacted(templates, "templates")
    cores = skew_join(oversized_members, templates, ["bucket"]).select(
        "handle",
        xxhash64(left(line, prefix_length), right(line, suffix_length)).alias("scope"),
        substring(
            line, prefix_length + 1, length - prefix_length - suffix_length
        ).alias("core"),
    )
    unsplit_members = skew_join(members, templates, ["bucket"], "left_anti")
    split_members = _find_shared_segment_buckets(cores.distinct(), max_edits)
    return materialise_compacted(
        unsplit_members.unionByName(split_members), "line-buckets"
    )


def _tiles(members: DataFrame, lines: DataFrame, block_lines: int) -> DataFrame:
    """Build a ``tile`` of sorted lines for each block and each pair of blocks in a bucket."""
    load = greatest(lit(1 / block_lines), F.length("line") / BLOCK_CHARACTERS)
    loads = members.join(lines.select("handle", load.alias("load")), "handle")
    block_counts = loads.groupBy("bucket").agg(
        ceil(F.round(F.sum("load"), 6)).alias("blocks")
    )
    own_block = pmod("handle", "blocks")
    other_block = col("other")
    side = (own_block > other_block).alias("side")
    member = struct("place", col("line").cast("binary").alias("line"), side)
    return (
        skew_join(members, block_counts, ["bucket"])
        .join(lines, "handle")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(
            "bucket", least(own_block, other_block), greatest(own_block, other_block)
        )
        .agg(sort_array(collect_list(member)).alias("tile"))
        .select("tile")
    )


def _bigram_parities(lines: list[str]) -> np.ndarray:
    """Return a 64-bit signature per line, in which each character bigram toggles one bit."""
    codes = code_points("\n".join(["", *lines, ""]))
    bits = np.uint64(1) << (combine(codes[:-1], codes[1:]) >> np.uint64(58))
    return np.bitwise_xor.reduceat(
        bits, sizes_to_offsets([len(line) + 1 for line in lines])[:-1]
    )


def _match_tile_by_edit_distance(
    tile: pa.StructArray, max_edits: int
) -> Iterator[bytes]:
    """Yield lines within ``max_edits`` of an earlier one (across blocks, if the tile has two)."""
    raw_lines = tile.field("line").to_pylist()
    sides = np.array(tile.field("side"))
    lines = [line.decode(errors="replace") for line in raw_lines]
    lengths = np.array([len(line) for line in lines], np.int32)
    parities = _bigram_parities(lines)
    # Each edit removes at most two bigrams and adds at most two.
    hamming_distances = np.bitwise_count(parities[:, None] ^ parities)
    is_candidate = (hamming_distances <= 4 * max_edits) & (
        np.abs(lengths[:, None] - lengths) <= max_edits
    )
    is_candidate &= np.tri(len(lines), k=-1, dtype=bool)
    if sides.any():
        is_candidate &= sides[:, None] != sides
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[i])
        ranked_candidates = candidates[np.argsort(hamming_distances[i, candidates])]
        edit_distances = (
            banded_distance(lines[i], lines[j], max_edits) for j in ranked_candidates
        )
        if any(distance <= max_edits for distance in edit_distances):
            yield raw_lines[i]
