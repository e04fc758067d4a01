import random

from hypothesis import given
from hypothesis import strategies as st

from roadledger.llm.edit_distance import banded_distance, substring_distance
from tests.llm.corpora import edit_distance, apply_random_edits, random_text

TEXTS = st.text("ab\U0001f600", max_size=12)


@given(TEXTS, TEXTS)
def test_substring_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == edit_distance(
        pattern, text, anywhere=True
    )


@given(TEXTS, TEXTS, st.integers(0, 5))
def test_banded_distance_matches_reference_up_to_limit(left, right, limit):
    assert banded_distance(left, right, limit) == min(
        edit_distance(left, right), limit + 1
    )


def test_distances_match_reference_for_inputs_longer_than_machine_word():
    rng = random.Random(0)
    for _ in range(150):
        original = random_text(rng, 14, "ab")
        edited = apply_random_edits(rng, original, rng.randrange(6), "ab")
        assert banded_distance(original, edited, 3) == min(
            edit_distance(original, edited), 4
        )
        assert substring_distance(original, edited) == edit_distance(
            original, edited, anywhere=True
        )
