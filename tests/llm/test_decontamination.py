import random

import pytest
from pyspark.sql.functions import lit

from roadledger.llm.decontamination import drop_contaminated, find_leaks, normalise
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    edit_distance,
    make_df,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


@pytest.mark.parametrize("block_characters", [10_000, 120])
def test_find_leaks_matches_brute_force_across_block_sizes(spark, block_characters):
    rng = random.Random(0)
    items = [*enumerate(random_text(rng, 9, "abc") for _ in range(4)), (4, "ab" * 20)]
    rows = []
    for i in range(80):
        quote = apply_random_edits(rng, rng.choice(items)[1], rng.randrange(11))
        context = [random_text(rng, rng.randrange(4), "abc") for _ in range(2)]
        rows.append((i, quote.join(context)))
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in rows
        for item_id, item in items
        if (distance := edit_distance(item, normalise(text), anywhere=True))
        <= 0.1 * len(item)
    ]
    docs = add_conflicting_columns(make_df(spark, rows))
    result = find_leaks(
        docs, make_df(spark, items, BENCHMARK_SCHEMA), 0.1, block_characters
    )
    leaks = [
        (row[0], *leak.values())
        for row in check_and_drop_conflicting_columns(result)
        for leak in row[2]
    ]
    assert 20 < len(expected) < 70
    assert_same_rows(leaks, expected)


@pytest.mark.parametrize("block_characters", [10_000, 120])
def test_passage_leaks_match_brute_force(spark, block_characters):
    rng = random.Random(0)
    items = [*enumerate(random_text(rng, num_words, "abc") for num_words in (14, 20))]

    def get_match_distances(patterns, text):
        candidates = (
            (edit_distance(pattern, text, anywhere=True), len(pattern))
            for pattern in patterns
        )
        return [distance for distance, length in candidates if distance <= 0.1 * length]

    rows, expected = [], []
    for doc_id in range(40):
        words = rng.choice(items)[1].split()
        start = rng.randrange(len(words) - 12)
        # Inject synthetic typos.
        quote = apply_random_edits(
            rng, " ".join(words[start:][: rng.randint(11, 16)]), rng.randrange(10)
        )
        text = normalise(
            f"{random_text(rng, 2, 'abc')} {quote} {random_text(rng, 2, 'abc')}"
        )
        rows.append((doc_id, text))
        for item_id, item in items:
            words = item.split()
            passages = [" ".join(words[i : i + 13]) for i in range(len(words) - 12)]
            if distances := get_match_distances([item], text) or get_match_distances(
                passages, text
            ):
                expected.append((doc_id, item_id, min(distances)))
    result = find_leaks(
        make_df(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        0.1,
        block_characters,
    )
    leaks = [(row.doc_id, *leak) for row in result.collect() for leak in row.leaks]
    assert 10 < len(expected) < 35
    assert_same_rows(leaks, expected)


def test_detects_passages_from_item_without_spaces(spark):
    item = random_text(random.Random(0), 200).replace(" ", "")
    docs = make_df(spark, [(1, item[100:500]), (2, item[100:150])])
    result = drop_contaminated(docs, make_df(spark, [(1, item)], BENCHMARK_SCHEMA))
    assert collect_rows(result.select("doc_id")) == [(2,)]


def test_drops_only_contaminated_documents(spark):
    item = "What is the airspeed of an unladen swallow, and who wants to know?"
    items = [(1, item), (1, item), (2, None), (3, " "), (None, "zq" * 9)]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    long_text = random_text(random.Random(0), 50_000)
    contaminated_rows = [
        (1, item.upper().replace(" ", "\n  ")),
        (2, long_text + item),
        (None, "zq" * 50_000),
    ]
    clean_rows = [*make_edge_case_rows(), (1, item[:40])]
    docs = add_conflicting_columns(
        make_df(spark, clean_rows + contaminated_rows)
    ).withColumn("leaks", lit(0))
    actual = check_and_drop_conflicting_columns(drop_contaminated(docs, benchmark))
    assert_same_rows(actual, [(*row, 0) for row in clean_rows])


def test_empty_benchmark_with_invalid_utf8_text_finds_no_leaks(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(unhex('61FF62')) AS text")
    result = find_leaks(docs, make_df(spark, [], BENCHMARK_SCHEMA))
    assert collect_rows(result.drop("text")) == [(1, [])]
