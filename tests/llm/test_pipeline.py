import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from roadledger.llm import queries
from roadledger.storage import materialise
from tests.comparison import collect_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.shard_plan,
    queries.near_duplicate_classes,
    queries.deduplicated_lines,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.exact_copies,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_languages,
]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts, (footer, item) = [random_text(rng, 150) for _ in range(6)], [
        random_text(rng, 20) for _ in "ab"
    ]
    texts = {
        **dict(enumerate(clean_texts[:4])),
        10: "12345",
        11: None,
        20: f"{clean_texts[4]}\n{footer}",
        21: f"{clean_texts[5]}\n{footer}!",
        22: clean_texts[0],
        30: f"{clean_texts[1]} with some more words",
        40: f"{random_text(rng, 50)} {item} {random_text(rng, 50)}",
    }
    rows = [
        (doc_id, text, "en", None, None)
        for doc_id, text in [*texts.items(), (3, clean_texts[3])]
    ]
    source_dir = write_corpus(tmp_path, rows, benchmark=[(1, item)])
    docs = add_conflicting_columns(
        spark.read.parquet(f"{source_dir}/documents.parquet")
    )
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialise(stage(spark, docs, source_dir), name)
        assert result.dtypes == docs.dtypes
        dropped_ids = docs.select("doc_id").exceptAll(result.select("doc_id"))
        dropped_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(dropped_ids))
        )
        docs = result
    assert dropped_ids_by_stage == [[10, 11], [22], [3, 30], [40]]
    assert (
        21,
        clean_texts[5],
        "en",
        None,
        len(clean_texts[5]),
    ) in check_and_drop_conflicting_columns(docs)
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, source_dir)
    assert {chunk.doc_id for chunk in chunks.collect()} == {0, 1, 2, 3, 20, 21}


def test_contaminated_document_is_still_dropped_after_line_dedup(spark, tmp_path):
    rng = random.Random(0)
    item = "\n".join(random_text(rng, 15) for _ in range(3))
    texts = [
        random_text(rng, 100),
        *(f"{random_text(rng, 50)} {item} {random_text(rng, 50)}" for _ in "ab"),
    ]
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, benchmark=[(1, item)])
    )
    assert {chunk.doc_id for chunk in chunks.collect()} == {0}


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_all_queries_handle_empty_and_edge_case_tables(spark, tmp_path, rows):
    documents = [(*row, [None, "en"][i % 2], None, None) for i, row in enumerate(rows)]
    labels = [
        (row[0], *[(0, 1), (1, 0), (None, None)][i % 3])
        for i, row in enumerate(rows * 2)
    ]
    source_dir = write_corpus(tmp_path, documents, labels, benchmark=rows[:5])
    jobs = [corpus_pipeline.run, queries.packed_sequences, *PER_DOCUMENT_QUERIES]
    with ThreadPoolExecutor(4) as pool:
        cleaned, packed, *results = pool.map(
            lambda job: collect_rows(job(spark, source_dir)), jobs
        )
    ids = sorted((doc_id for doc_id, _ in rows), key=str)
    assert all(sorted((row[0] for row in result), key=str) == ids for result in results)
    assert (
        sorted((doc_id for doc_id, start, *_ in packed if start == 0), key=str) == ids
    )
    assert {row[0] for row in cleaned} == set(ids) - {-1, -2, -3, -4, -5}
