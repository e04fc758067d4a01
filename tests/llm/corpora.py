"""Small synthetic corpora for the tests."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    dict(doc_id="int64", text="string", lang="string", source="string", n_chars="int64")
)
LABELS_SCHEMA = pa.schema(dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()))
BENCHMARK_SCHEMA = pa.schema(dict(item_id=pa.int64(), text=pa.string()))

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block Bucket digest found group handle KEY label line node place point record row serial "
    "start verdict _doc _removed _rank _key_hash odd.name"
).split()


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate ``num_words`` space-separated random words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "xyzé"
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to ``text``."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def edit_distance(source: str, target: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``target``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return min(row) if anywhere else row[-1]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build (ID, text) rows with nulls, blanks, duplicates, ties, rare characters and a very long text."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 30)
    shared_text = random_text(rng, 40)
    return [
        *[(-1, None), (-2, ""), (-3, " \n\t\n"), (None, None), (-4, "12 345 !?")],
        *[
            (None, random_text(rng, 20)),
            (None, shared_text),
            (-5, shared_text),
            (-6, shared_text),
        ],
        *[(-7, duplicate_text), (-7, duplicate_text), (-7, random_text(rng, 25))],
        (-8, "naïve \U0001f600 \x00 中文 text\r\nİß <|endoftext|>  end "),
        (2**62, random_text(rng, 60_000)),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame, truncating ``schema`` to the row width (two columns if ``rows`` is empty)."""
    rows = list(rows)
    truncated_schema = pa.schema(list(schema)[: len(rows[0]) if rows else 2])
    return spark.createDataFrame(_make_arrow_table(rows, truncated_schema)).coalesce(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to ``docs``, each with its own name as the value."""
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_and_drop_conflicting_columns(result: DataFrame) -> list[tuple]:
    """Assert that ``CONFLICTING_COLUMNS`` are unchanged and return the rows without them."""
    table = result.toArrow()
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)
    return [
        tuple(row.values())
        for row in table.drop_columns(CONFLICTING_COLUMNS).to_pylist()
    ]


def write_corpus(output_dir, documents=(), labels=(), benchmark=()) -> str:
    """Write the three corpus tables to ``output_dir``."""
    pq.write_table(
        _make_arrow_table(documents, DOCUMENTS_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        _make_arrow_table(labels, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    pq.write_table(
        _make_arrow_table(benchmark, BENCHMARK_SCHEMA), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def _make_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
