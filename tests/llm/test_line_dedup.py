import random

import pytest

from roadledger.llm.line_dedup import drop_repeated_lines
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    edit_distance,
    make_df,
    apply_random_edits,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_dedup_lines(rows, max_edits, min_near_length):
    def is_duplicate(line, seen_line):
        min_length, max_length = sorted((len(line), len(seen_line)))
        is_candidate = (
            min_near_length <= min_length and max_length - min_length <= max_edits
        )
        return (
            line == seen_line
            or is_candidate
            and edit_distance(line, seen_line) <= max_edits
        )

    seen = set()
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


@pytest.mark.parametrize(
    ("max_edits", "min_near_length", "block_lines"),
    [(2, 10, 1024), (3, 1, 8), (1, 12, 4)],
)
def test_line_dedup_matches_brute_force(spark, max_edits, min_near_length, block_lines):
    rng = random.Random(max_edits)
    originals = [random_text(rng, rng.randint(1, 6), "abç") for _ in range(16)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
        for _ in range(200)
    ]
    lines += [f"seen by {rng.randrange(30_000)} readers" for _ in range(60)] + [""] * 5
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    result = drop_repeated_lines(
        make_df(spark, rows),
        max_edits,
        min_near_length,
        count_as="gone",
        block_lines=block_lines,
    )
    assert_same_rows(result, brute_force_dedup_lines(rows, max_edits, min_near_length))


@pytest.mark.parametrize("block_lines", [1024, 4])
def test_single_word_edit_dedup_matches_brute_force(spark, block_lines):
    rng = random.Random(0)
    originals = [
        random_text(rng, num_words).split()
        for num_words in (11, 12, 13, 15, 16, 17, 23, 24, 32)
    ]
    lines = []
    # Apply up to two synthetic word edits: substitution, insertion or deletion.
    for words in map(list, originals * 14):
        for _ in range(rng.randrange(3)):
            pos, (num_inserted, num_deleted) = rng.randint(0, len(words)), rng.choice(
                [(1, 0), (0, 1), (1, 1)]
            )
            words[pos : pos + num_deleted] = [
                random_text(rng, 1, "xyzé") * 3
            ] * num_inserted
        lines.append(words)

    def is_duplicate(words, seen_words):
        if (
            min(len(words), len(seen_words)) >= 12
            and edit_distance(words, seen_words) <= 1
        ):
            return True
        line = " ".join(words)
        seen_line = " ".join(seen_words)
        return (
            abs(len(line) - len(seen_line)) <= 2 and edit_distance(line, seen_line) <= 2
        )

    rows = [*enumerate(map(" ".join, lines))]
    duplicate_ids = {
        i
        for i, words in enumerate(lines)
        if any(is_duplicate(words, seen) for seen in lines[:i])
    }
    assert 40 < len(duplicate_ids) < 100
    expected = [
        (doc_id, "" if doc_id in duplicate_ids else text) for doc_id, text in rows
    ]
    assert_same_rows(
        drop_repeated_lines(make_df(spark, rows), block_lines=block_lines), expected
    )


def test_handles_edge_case_documents(spark):
    long_line = random_text(random.Random(0), 40_000)
    many_lines = "\n".join(map(str, range(50_000)))
    cases = [
        (None, "Yes.\nunnamed", "unnamed"),
        (1, None, None),
        (2, "", ""),
        (3, "Yes.\n\nYet.\n\n \nYes.\n", "Yes.\n\nYet.\n\n \n"),
        *[(4, "listed twice\nYet.", "listed twice")] * 2,
        (4, "same id, other text", "same id, other text"),
        (5, long_line, long_line),
        (6, f"x{long_line}y", ""),
        (7, "again\n" * 50_000, "again\n"),
        (8, f"again\n{many_lines}", many_lines),
    ]
    docs = add_conflicting_columns(make_df(spark, [row[:2] for row in cases]))
    actual = check_and_drop_conflicting_columns(
        drop_repeated_lines(docs).filter("text IS DISTINCT FROM 'other'")
    )
    assert_same_rows(actual, [row[::2] for row in cases])
