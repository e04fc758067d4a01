"""Queries that run each corpus operator with its default settings on a directory of tables.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of them, and the test items in ``benchmark`` (item_id, text). Each
model excludes one fold of the documents from training and flags it ``held_out`` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from roadledger.llm.corpus import in_fold, read_table, text_or_empty
from roadledger.llm.decontamination import find_leaks
from roadledger.llm.exact_dedup import find_duplicate_groups
from roadledger.llm.jaccard_join import find_similarity_clusters
from roadledger.llm.language_id import fit_language_model, identify_languages
from roadledger.llm.line_dedup import drop_repeated_lines
from roadledger.llm.packing import pack_documents
from roadledger.llm.pii import detect_pii, fit_pii_model
from roadledger.llm.pii_patterns import PATTERN_KINDS
from roadledger.llm.quality import fit_quality_model, score_quality
from roadledger.llm.sharding import assign_shards, stored_size
from roadledger.llm.toxicity import fit_lexicon, score_toxicity
from roadledger.operators.joins import skew_join
from roadledger.operators.sizing import broadcast_if_small

NUM_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing matches as ``item_id:distance``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_leaks(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        _format_struct_array(col("leaks"), "item_id", "distance").alias("items"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, plus counts and a digest of its pattern matches."""
    docs = _read_documents(spark, sf_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detect_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(_format_struct_array(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(col("spans"), "kind", "start", "end").alias("spans"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the copy to keep."""
    return find_duplicate_groups(_read_documents(spark, sf_dir))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    cleaned = drop_repeated_lines(
        _read_documents(spark, sf_dir), count_as="lines_removed"
    )
    return cleaned.select("doc_id", "text", "lines_removed")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(0, 5)
    lexicon = fit_lexicon(_read_labelled_examples(spark, sf_dir, "toxic", ~held_out))
    return _select_predictions(score_toxicity(docs, lexicon), held_out, threshold=0.5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        _read_labelled_examples(spark, sf_dir, "quality", ~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, threshold=0.7)


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of ``NUM_SHARDS`` shards of roughly equal byte size."""
    metadata = _read_documents(spark, sf_dir).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return assign_shards(
        metadata, SHARD_DIMENSIONS, col("size"), shards=NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return find_similarity_clusters(_read_documents(spark, sf_dir))


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk with its token id checksum and position in a packed sequence."""
    chunks = pack_documents(
        _read_documents(spark, sf_dir), tokenizer_file or default_tokenizer_file()
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def _read_labelled_examples(
    spark: SparkSession, sf_dir: str, label_col: str, id_filter: Column
) -> DataFrame:
    """Read the ``text`` and ``label`` of labelled documents whose id matches ``id_filter``."""
    labels = read_table(spark, sf_dir, "labels").filter(id_filter)
    labels = labels.select(
        col("doc_id").cast("long"), col(label_col).alias("label")
    ).distinct()
    texts = _read_documents(spark, sf_dir).select(col("doc_id").cast("long"), "text")
    return skew_join(texts, broadcast_if_small(labels), ["doc_id"]).drop("doc_id")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _format_struct_array(records: Column, *fields: str) -> Column:
    """Format an array of structs as comma-separated records of colon-separated ``fields``."""
    texts = transform(
        records, lambda record: concat_ws(":", *(record[f] for f in fields))
    )
    return array_join(texts, ",")
