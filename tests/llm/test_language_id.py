import random

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import queries
from roadledger.llm.gru import BiGru
from roadledger.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "bcd", "cda", "dab"], "down": ["cba", "dcb", "adc", "bad"]}


def generate_text(language, num_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, 50, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, None, "up"), (1, "123", "digits"), (2, "abc", None), rows[0]]
    return fit_language_model(make_df(spark, rows), steps=100)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(*(param.astype(float) for param in BiGru.untrained(3, 2, 3, rng)))
    symbols = rng.integers(3, size=(5, 2))
    labels = np.array([2, 0])
    weights = rng.random((5, 2))

    def compute_loss():
        return -(
            weights * np.log(network.probabilities(symbols)[:, labels, [0, 1]])
        ).sum()

    for param, gradient in zip(network, network.gradients(symbols, labels, weights)):
        for index in np.ndindex(param.shape):
            baseline_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_probabilities_reflect_all_parts_of_long_text(model):
    text = f"{generate_text('up', 10_000)} {generate_text('down', 30_000)}"
    assert model.languages == ("down", "up")
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(
        [0.75, 0.25], abs=0.03
    )


def test_texts_without_letters_are_undetermined(spark, model):
    result = check_and_drop_conflicting_columns(
        identify_languages(
            add_conflicting_columns(make_df(spark, make_edge_case_rows())), model
        )
    )
    assert_same_rows([row[:2] for row in result], make_edge_case_rows())
    for _, text, language, score in result:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filter_keeps_high_confidence_texts_in_target_languages(spark, model):
    expected_row = (1, generate_text("up", 30))
    rejected_rows = [
        (2, generate_text("down", 30)),
        (3, None),
        (4, generate_text("up", 60) + generate_text("down", 40)),
    ]
    result = filter_by_language(
        add_conflicting_columns(make_df(spark, [expected_row, *rejected_rows])),
        model,
        ("up",),
        0.8,
    )
    assert check_and_drop_conflicting_columns(result) == [expected_row]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = make_df(spark, [(1, "words", None)])
    result = identify_languages(docs, fit_language_model(docs))
    assert collect_rows(result) == [(1, "words", None, "und", 0.0)]


def test_default_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_df(
        spark, [(1, "words", None), (2, "123", None), (3, None, None), (4, "", None)]
    )
    untrained_model = fit_language_model(docs)
    assert collect_rows(filter_by_language(docs, untrained_model)) == [
        (1, "words", None)
    ]
    assert filter_by_language(docs, untrained_model, ("up",)).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, sample_source):
    docs = spark.read.parquet(f"{sample_source}/documents.parquet")
    held_out = (
        queries.document_languages(spark, sample_source)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
