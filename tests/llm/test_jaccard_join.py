import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import jaccard_join
from roadledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_clusters,
)
from roadledger.llm.minhash import Banding, hash_ngrams
from tests.comparison import assert_same_rows, components_of
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def make_near_duplicates():
    """Generate near-duplicate rows by copying earlier texts and replacing up to three words."""
    rng = random.Random(0)
    texts = [random_text(rng, rng.randint(40, 160)) for _ in range(12)]
    while len(texts) < 150:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = random_text(rng, 1)
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate([*texts, "Two words", "two\nWORDS", "two other words"]))


def brute_force_similar_pairs(rows):
    def get_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    pairs = combinations(enumerate(get_shingles(text) for _, text in rows), 2)
    overlaps = (
        (i, j, len(left & right), len(left) + len(right))
        for (i, left), (j, right) in pairs
    )
    return {
        (i, j): overlap / (total - overlap)
        for i, j, overlap, total in overlaps
        if 9 * overlap >= 4 * total
    }


def brute_force_clusters(rows):
    edges = brute_force_similar_pairs(rows)
    for members in components_of(
        [*edges, *((node, node) for node in range(len(rows)))]
    ):
        min_doc_id = min(
            (rows[node][0] for node in members if rows[node][0] is not None),
            default=None,
        )
        for node in members:
            yield rows[node][0], min_doc_id, len(members), sum(
                node in edge for edge in edges
            )


@pytest.mark.parametrize("block_texts", [1024, 4])
def test_clusters_and_degrees_match_brute_force(spark, block_texts):
    rows = make_near_duplicates() + make_edge_case_rows()
    docs = add_conflicting_columns(make_df(spark, rows))
    result = find_similarity_clusters(docs, SimilarityConfig(block_texts=block_texts))
    assert_same_rows(result, brute_force_clusters(rows))


def test_similar_pairs_of_distinct_texts_appear_once_with_jaccard_score(spark):
    rows = [
        *make_near_duplicates(),
        (200, "a b c d e f g h"),
        (201, "a b c d e f g h i"),
    ]
    distinct = sorted(
        (doc_id, text) for text, doc_id in {t: i for i, t in rows[::-1]}.items()
    )
    pairs = brute_force_similar_pairs(distinct)
    expected = [
        (distinct[i][0], distinct[j][0], jaccard) for (i, j), jaccard in pairs.items()
    ]
    assert (200, 201, 0.8) in expected
    assert_same_rows(
        find_similar_pairs(make_df(spark, rows), SimilarityConfig(block_texts=8)),
        expected,
    )


def test_keeps_one_complete_row_per_cluster(spark):
    text, other_text = (random_text(random.Random(seed), 100) for seed in (1, 2))
    expected = [(1, text), (1, other_text), (4, None), (None, "alone")]
    duplicates = [
        (1, text),
        (2, text),
        (None, text),
        (3, f"{other_text} more"),
        (5, " "),
    ]
    result = drop_near_duplicates(
        add_conflicting_columns(make_df(spark, duplicates + expected))
    )
    assert_same_rows(check_and_drop_conflicting_columns(result), expected)


@pytest.mark.parametrize("block_texts", [1, 4])
def test_multi_block_dedup_matches_brute_force(spark, block_texts):
    rows = make_near_duplicates()
    canonical_ids = {min_doc_id for _, min_doc_id, _, _ in brute_force_clusters(rows)}
    result = drop_near_duplicates(
        make_df(spark, rows), SimilarityConfig(block_texts=block_texts)
    )
    assert_same_rows(result, [row for row in rows if row[0] in canonical_ids])


def test_large_cluster_dedup_limits_replication_across_tiles(spark, monkeypatch):
    rng = random.Random(0)
    member_counts = []
    original_tiles = jaccard_join._tiles
    text = random_text(rng, 100)
    cluster = [(doc_id, f"{text} {doc_id}") for doc_id in range(2000)]
    dissimilar_row = (2000, f"{text} {random_text(rng, 30)}")

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        member_counts.append(tiles.selectExpr("explode(members)").count())
        return tiles

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    result = drop_near_duplicates(
        make_df(spark, [*cluster, dissimilar_row]), SimilarityConfig(block_texts=20)
    )
    assert_same_rows(result, [cluster[0], dissimilar_row])
    # An all-pairs block comparison would replicate each text to 100 tiles.
    assert sum(member_counts) < 5 * len(cluster)


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 128)
    assert banding == (24, 5) and Banding(23, 5).recall(0.8) < 0.9999
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    rng = random.Random(0)
    texts = [random_text(rng, 104).split() for _ in range(1000)]
    full_buckets, prefix_buckets = (
        Banding(24, 5).buckets(
            *hash_ngrams(pa.array(" ".join(words[:num_words]) for words in texts), 5)
        )
        for num_words in (104, 84)
    )
    assert np.mean(full_buckets == prefix_buckets) == pytest.approx(0.8**5, abs=0.015)
    assert (full_buckets == prefix_buckets).any(axis=1).mean() >= 0.999
