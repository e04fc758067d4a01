import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadledger.llm import tokenizing
from roadledger.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingConfig,
    assemble_sequences,
    plan_balanced_placements,
    pack_documents,
)
from roadledger.llm.queries import default_tokenizer_file, packed_sequences
from tests.comparison import collect_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\n\t.,'!<|1é中\xa0\x85 \x1c",
    "the",
    "s",
    "'ll",
    "Word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    for fragment_limit in (1, 2, 30, 30, 30, 1):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))
            for _ in range(1500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 16), max_size=30))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(capacity=16, attention_cost=0.5, min_cut=99)
    sequences = [[] for _ in range(-(-sum(lengths) // 16))]
    expected = []
    for doc_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[doc_index]
        if all(sum(sequence) + length > 16 for sequence in sequences):
            sequences.append([])
        candidates = [
            i for i, sequence in enumerate(sequences) if sum(sequence) + length <= 16
        ]
        best_index = min(candidates, key=lambda i: sum(map(config.cost, sequences[i])))
        expected.append((doc_index, 0, length, best_index, sum(sequences[best_index])))
        sequences[best_index].append(length)
    assert list(plan_balanced_placements(lengths, config)) == expected


def test_splits_document_that_fits_in_no_single_sequence():
    placements = list(
        plan_balanced_placements([7, 7, 6], PackingConfig(capacity=10, min_cut=2))
    )
    assert placements[2:] == [(2, 0, 3, 0, 7), (2, 3, 3, 1, 7)]


def test_documents_and_sequences_can_be_reconstructed_from_chunks(spark):
    rng = random.Random(0)
    config = PackingConfig(capacity=128, min_cut=4, always_pad=True)
    rows = [
        *make_edge_case_rows(),
        *((i, random_text(rng, rng.randrange(90))) for i in range(100)),
    ]
    chunks = pack_documents(
        add_conflicting_columns(make_df(spark, rows)), default_tokenizer_file(), config
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))

    actual, sequences = Counter(), defaultdict(bytes)
    for chunk in sorted(chunks.collect(), key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
        assert (chunk.length, 4 * chunk.offset) == (
            len(ids),
            len(sequences[chunk.sequence_id]),
        )
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids, chunk.start)
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert actual == expected
    assembled = {
        sequence_id: ids
        for sequence_id, ids, _ in collect_rows(assemble_sequences(chunks, config))
    }
    assert assembled == {
        sequence_id: ids.ljust(4 * 128, b"\0") for sequence_id, ids in sequences.items()
    }


@pytest.mark.parametrize(
    ("always_pad", "expected"), [(False, [1, 2, 8, 4, 8, 8, 8, 8]), (True, [8] * 8)]
)
def test_power_of_two_lengths_are_padded_only_with_always_pad(
    spark, always_pad, expected
):
    chunks = spark.range(1, 9).selectExpr(
        "id AS sequence_id",
        "0L AS offset",
        "id AS length",
        "unhex(repeat('07000000', id)) AS ids",
    )
    sequences = collect_rows(
        assemble_sequences(chunks, PackingConfig(capacity=8, always_pad=always_pad))
    )
    assert [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for _, ids, _ in sorted(sequences)
    ] == [
        [7] * num_tokens + [0] * (length - num_tokens)
        for num_tokens, length in enumerate(expected, 1)
    ]


def test_packs_sample_with_high_utilisation_and_no_shuffle(spark, sample_source):
    chunks = packed_sequences(spark, sample_source)
    assert "Exchange" not in chunks._jdf.queryExecution().executedPlan().toString()
    num_tokens, num_sequences = chunks.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens > 0.99 * 1024 * num_sequences
