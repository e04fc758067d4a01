"""Toxicity scoring based on a weighted lexicon.

Texts are normalised, so that "1d10t" matches "idiot", and one Aho-Corasick automaton finds all
terms and exception phrases in a single pass. The weights of the terms outside exceptions are summed
and normalised by text length, so a single match counts for less in a long document.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, log

from roadledger.llm.batches import map_texts
from roadledger.llm.fitting import Adam, SampleLimit, sigmoid, sample_training_data
from roadledger.llm.folding import normalise_words
from roadledger.storage import materialise

# Seed list of common English insults, keyed by weight. A trailing * matches any suffix.
INSULTS = {
    9.0: "asshole*, bastard*, bitch*, cretin*, dumbass*, fuck*, idiot*, imbecil*, kill yourself, "
    "moron*, piece of shit, scum, scumbag*",
    5.0: "clown, disgusting, dumb, go to hell, jerk, loser, losers, pathetic, shut up, stupid, "
    "trash, worthless",
}
# Allowlist of non-toxic phrases that contain one of these terms.
EXCEPTIONS = (
    "circus clown, clown fish, dumb luck, dumb terminal, idiot proof, idiot savant, jerk chicken, "
    "knee jerk, pathetic fallacy, soap scum, take out the trash, trash bag*, trash bin*, "
    "trash can, trash cans, winners and losers"
)
# Smoothing added to the word count, so that one match does not dominate a very short text.
PADDING_WORDS = 100
STEM_LENGTHS = range(5, 9)


class Lexicon:
    """Weighted terms, exception phrases and a bias (the log odds of a text with no matches).

    Terms and phrases match whole words after normalisation. A trailing ``*`` matches any suffix.
    """

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str], bias: float
    ):
        self.weights = {
            _normalise_term(term): weight for term, weight in weights.items()
        }
        self.exceptions = sorted(set(map(_normalise_term, exceptions)))
        self.bias = bias

    @classmethod
    def english(cls) -> "Lexicon":
        """Return the built-in English lexicon, which needs no labelled data."""
        weights = {
            term: weight
            for weight, terms in INSULTS.items()
            for term in terms.split(", ")
        }
        return cls(weights, EXCEPTIONS.split(", "), bias=-4.0)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map each pattern to its term (``None`` for an exception), length and trailing padding."""
        automaton = ahocorasick.Automaton()
        entries = {term: term for term in self.weights} | dict.fromkeys(self.exceptions)
        for entry, term in entries.items():
            if phrase := entry.removesuffix("*"):
                suffix = " " * (phrase == entry)
                automaton.add_word(
                    f" {phrase}{suffix}", (term, len(phrase), len(suffix))
                )
        automaton.make_automaton()
        return automaton

    def densities(self, text: str) -> dict[str, float]:
        """Return each term's frequency outside exceptions, per 100 words of padded length."""
        words = normalise_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = [
            (end - pad - length, end - pad, term)
            for end, (term, length, pad) in matches
        ]
        counts, exception_end = Counter(), -1
        for _, end, term in sorted(
            spans, key=lambda span: (span[0], span[2] is not None)
        ):
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term] += 1
        return {
            term: 100 * count / (len(words) + PADDING_WORDS)
            for term, count in counts.items()
        }

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        weighted_sums = [
            sum(
                self.weights[term] * density
                for term, density in self.densities(text).items()
            )
            for text in texts.to_pylist()
        ]
        return pa.array(sigmoid(np.array(weighted_sums, float) + self.bias))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1. Null, empty and unmatched texts are scored on the bias alone."""
    return docs.withColumn("score", map_texts(lexicon.scores, "double"))


def fit_lexicon(
    examples_df: DataFrame,
    seed: Lexicon | None = None,
    sample_limit: SampleLimit = SampleLimit(rows=6000, text_bytes=32 << 20),
    max_terms: int = 5000,
) -> Lexicon:
    """Extend the ``seed`` lexicon from examples with ``text`` and ``label`` (1 toxic, 0 clean).

    Trains on a sample capped by ``sample_limit``. Adds up to ``max_terms`` words and stems
    associated with toxic texts, in any language, then refits all weights by non-negative logistic
    regression, which drops terms that only co-occur with toxic ones. Other labels are ignored.
    Returns ``seed`` (the English lexicon by default) unless both labels are present.
    """
    seed = seed or Lexicon.english()
    sample_df = sample_training_data(
        examples_df.filter("label IN (0, 1)"), sample_limit
    )
    sample_df = materialise(sample_df.repartition(8), "toxicity-sample")
    table = sample_df.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    is_toxic = table["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return seed

    candidates = _find_toxic_terms(
        sample_df, int(is_toxic.sum()), int((~is_toxic).sum()), max_terms
    )
    lexicon = Lexicon(
        dict.fromkeys(candidates, 0.0) | seed.weights, seed.exceptions, seed.bias
    )
    densities = [lexicon.densities(text.as_py()) for text in table["text"]]
    weights, bias = _fit_weights(
        lexicon, densities, is_toxic, table["weight"].to_numpy()
    )
    fitted = {
        term: float(weight)
        for term, weight in zip(lexicon.weights, weights)
        if weight > 0.05
    }
    return Lexicon(fitted, seed.exceptions, bias)


def _normalise_term(term: str) -> str:
    return " ".join(normalise_words(term)) + "*" * term.endswith("*")


def _extract_terms(texts: pa.Array) -> pa.Array:
    def tokenise(text: str) -> list[str]:
        words = set(normalise_words(text))
        stems = {
            f"{word[:size]}*"
            for size in STEM_LENGTHS
            for word in words
            if len(word) >= size
        }
        return [*words, *stems]

    return pa.array(map(tokenise, texts.to_pylist()), pa.list_(pa.string()))


def _find_toxic_terms(
    sample_df: DataFrame, total_toxic: int, total_clean: int, limit: int
) -> list[str]:
    """Return terms whose document frequency is several times higher in toxic than clean texts."""
    prior = total_toxic / (total_toxic + total_clean)
    toxic_count = col("toxic")
    clean_count = col("clean")
    ratio = ((toxic_count + prior) / total_toxic) / (
        (clean_count + 1 - prior) / total_clean
    )
    candidates_df = (
        sample_df.select(
            "label", map_texts(_extract_terms, "array<string>").alias("terms")
        )
        .select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS clean"))
        .filter((toxic_count >= 2) & (ratio >= 4))
        .orderBy(desc(toxic_count * log(ratio)), "term")
    )
    return [row.term for row in candidates_df.take(limit)]


def _fit_weights(
    lexicon: Lexicon,
    densities: list[dict[str, float]],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    steps: int = 600,
    l1_penalty: float = 0.03,
    l2_penalty: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by projected gradient descent, regularised towards ``lexicon``."""
    vocabulary = {term: index for index, term in enumerate(lexicon.weights)}
    doc_ids = np.repeat(np.arange(len(densities)), [len(doc) for doc in densities])
    term_ids = np.array([vocabulary[term] for doc in densities for term in doc], int)
    values = np.array([density for doc in densities for density in doc.values()])
    sample_weights = sample_weights / sample_weights.mean()
    initial_weights = np.array(list(lexicon.weights.values()), float)
    weights = initial_weights.copy()
    bias = np.array([lexicon.bias], float)
    optimiser = Adam([weights, bias])
    for step in range(steps):
        probabilities = sigmoid(
            np.bincount(doc_ids, values * weights[term_ids], len(labels)) + bias
        )
        errors = sample_weights * (probabilities - labels)
        penalty = l2_penalty * (weights - initial_weights) + l1_penalty * (
            initial_weights == 0
        )
        gradient = (
            np.bincount(term_ids, values * errors[doc_ids], len(weights)) + penalty
        )
        optimiser.step(
            [gradient, errors.sum() + bias - lexicon.bias],
            rate=0.3 * (1 - step / steps),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
