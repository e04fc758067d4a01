"""Bit-parallel Levenshtein distances: insertions, deletions and substitutions each cost one.

Both distance functions encode a column of the distance matrix as bit vectors ``vp`` and ``vn``,
which mark vertical deltas of +1 and -1. ``hp`` and ``hn`` mark the horizontal deltas, and ``d0``
marks zero diagonal deltas. See Myers, "A Fast Bit-Vector Algorithm for Approximate String
Matching Based on Dynamic Programming" (1999), and Hyyrö, "A Bit-Vector Algorithm for Computing
Levenshtein and Damerau Edit Distances" (2003).
"""

from bisect import bisect_left


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    char_masks: dict[str, int] = {}
    for row, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_bit = all_rows_mask ^ all_rows_mask >> 1
    vp, vn = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        if hp & last_row_bit:
            distance += 1
        elif hn & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & all_rows_mask
        vn = d0 & hp << 1 & all_rows_mask
    return min_distance


def common_prefix_length(one: str, other: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    lengths = range(1, min(len(one), len(other)) + 1)
    return bisect_left(lengths, True, key=lambda length: one[:length] != other[:length])


def banded_distance(one: str, other: str, limit: int) -> int:
    """Return the edit distance between two strings, or ``limit + 1`` if it exceeds ``limit``.

    The vectors cover only the ``2 * limit + 1`` diagonals reachable within ``limit`` edits, and
    shift down one row per column. The cost is therefore linear in the string length.
    """
    shorter, longer = sorted((one, other), key=len)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return limit + 1
    common_length = common_prefix_length(shorter, longer)
    shorter = shorter[common_length:][::-1]
    longer = longer[common_length:][::-1]
    common_length = common_prefix_length(shorter, longer)
    columns = shorter[common_length:]
    rows = [*[None] * limit, *longer[common_length:]]

    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    last_diagonal_bit = 1 << limit + distance
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    for column, char in enumerate(columns):
        band_chars = rows[column : column + width]
        match_mask = sum(
            1 << bit for bit, row_char in enumerate(band_chars) if row_char == char
        )
        d0 = (((match_mask & vp) + vp ^ vp) | match_mask | vn) & band_mask
        if not d0 & last_diagonal_bit:
            distance += 1
            if distance > limit:
                break
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return distance
