"""Tests for training data sampling, the quality classifier and the toxicity lexicon.

The insults and their obfuscated variants are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from roadledger.llm import queries
from roadledger.llm.fitting import SampleLimit, sample_training_data
from roadledger.llm.folding import normalise_words
from roadledger.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    ngram_indicators,
    score_quality,
)
from roadledger.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    write_corpus,
)

EXAMPLES_SCHEMA = pa.schema(dict(text=pa.string(), label=pa.int32()))


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    examples = spark.range(5000).selectExpr(
        "lpad(id, 20, 0) AS text", "int(id < 100) AS label"
    )
    sample = collect_rows(sample_training_data(examples, SampleLimit(rows=200)))
    assert 150 < len(sample) <= 200 and sum(label for _, label, _ in sample) > 80
    assert {round(weight) for *_, weight in sample} == {1, 49}
    byte_limited = sample_training_data(
        examples.repartition(7), SampleLimit(rows=200, text_bytes=1000)
    )
    assert collect_rows(byte_limited) == sample[:50]


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_predicts_holdout_labels_without_leakage(
    spark, sample_source, tmp_path, query, label, least_accuracy
):
    scores = collect_rows(query(spark, sample_source))
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in scores if held_out
    }
    labels = pq.read_table(f"{sample_source}/labels.parquet")
    holdout_rows = [row for row in labels.to_pylist() if row["doc_id"] in predictions]
    assert (
        np.mean([predictions[row["doc_id"]] == row[label] for row in holdout_rows])
        > least_accuracy
    )

    flipped_labels = [
        (i, 1 - q, 1 - t) if i in predictions else (i, q, t)
        for i, q, t in collect_rows(labels)
    ]
    documents = [
        row[:2]
        for row in collect_rows(pq.read_table(f"{sample_source}/documents.parquet"))
    ]
    assert_same_rows(
        query(spark, write_corpus(tmp_path, documents, flipped_labels)), scores
    )


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 3))
    labels = np.sign(features[:, 0] + rng.normal(size=40))
    rows = [(np.arange(3), vector) for vector in features]
    solution = np.append(*dual_coordinate_descent(rows, labels, 3, 1.0, 1e-9, 5000))

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - labels * (features @ weights[:3] + weights[3]), 0).sum()
        )

    perturbed = solution + rng.normal(0, 0.02, (500, 4))
    assert objective(solution) <= min(map(objective, perturbed))


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["a b c d e f", "", "f f", "one"]
    doc_indices, features = ngram_indicators(pa.array(texts))
    for index, text in enumerate(texts):
        assert list(features[doc_indices == index]) == list(
            ngram_indicators(pa.array([text]))[1]
        )


def test_quality_model_detects_repetition_of_unseen_words(spark):
    rng = random.Random(0)

    def make_repetitive_text():
        return " ".join([random_text(rng, 1)] * 20 + [random_text(rng, 1)] * 20)

    examples = [
        row
        for _ in range(30)
        for row in ((random_text(rng, 40), 1), (make_repetitive_text(), 0))
    ]
    examples += [(None, 0), ("no label", None), ("odd label", 7), examples[0]]
    model = fit_quality_model(make_df(spark, examples, EXAMPLES_SCHEMA))
    rows = [
        (1, random_text(rng, 60)),
        (2, make_repetitive_text()),
        *make_edge_case_rows(),
    ]
    scored = check_and_drop_conflicting_columns(
        score_quality(add_conflicting_columns(make_df(spark, rows)), model)
    )
    scores = {doc_id: score for doc_id, _, score in scored}
    assert scores[1] > 0.9 > 0.1 > scores[2] and scores[-1] == scores[-2]
    assert len(scored) == len(rows) and all(0 <= score <= 1 for *_, score in scored)


@pytest.mark.parametrize("rows", [[], [("good", 1)], [("good", 1), (None, 0)]])
def test_models_fit_on_empty_or_minimal_training_data(spark, rows):
    examples = make_df(spark, rows, EXAMPLES_SCHEMA)
    texts = pa.array(["", "good"])
    for model in (fit_quality_model(examples), fit_lexicon(examples)):
        assert all(0 <= score <= 1 for score in model.scores(texts).to_pylist())


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT!!", "1d10t", "id!ot", "іdіοt", "ｉd​iot", "ídiöt", "idiot$$$"],
)
def test_normalises_obfuscated_words(disguise):
    assert normalise_words(disguise) == ["idiot"]


def test_lexicon_matches_whole_words_skips_exceptions_and_normalises_by_length():
    lexicon = Lexicon(
        {"trash": 2, "idiot*": 3, "shut up": 1}, ["trash can", "the trash"], -1
    )
    text = "Trash, tr4sh can; trashy the trash... 1diots $hut\nup! TRASH"
    density_per_match = 100 / 110
    assert lexicon.densities(text) == {
        "trash": 2 * density_per_match,
        "idiot*": density_per_match,
        "shut up": density_per_match,
    }
    log_odds = (2 * 2 + 3 + 1) * density_per_match - 1
    assert lexicon.scores(pa.array([text]))[0].as_py() == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_english_lexicon_detects_toxicity_without_training(spark):
    long_text = random_text(random.Random(0), 30_000, "bdkpuvw")
    rows = [
        (1, "you stupid m0ron"),
        (2, f"{long_text} moron"),
        (3, long_text + " idiot" * 400),
        *make_edge_case_rows(),
    ]
    docs = add_conflicting_columns(make_df(spark, rows)).withColumn(
        "score", lit("replaced")
    )
    scored = check_and_drop_conflicting_columns(score_toxicity(docs, Lexicon.english()))
    assert len(scored) == len(rows)
    assert {doc_id for doc_id, _, score in scored if score >= 0.5} == {1, 3}


def test_lexicon_learns_new_terms_and_ignores_cooccurring_words(spark):
    rng = random.Random(0)
    examples = [(random_text(rng, 50), 0) for _ in range(200)]
    examples += [
        (f"{random_text(rng, 50)} zorbak zorbak {'often' * (n < 8)}", 1)
        for n in range(30)
    ]
    lexicon = fit_lexicon(make_df(spark, examples, EXAMPLES_SCHEMA))
    toxic_score, cooccurring_score = lexicon.scores(
        pa.array(["a Z0RBAK, a zorbak", "often, often"])
    ).to_pylist()
    assert toxic_score > 0.9 and cooccurring_score < 0.3
