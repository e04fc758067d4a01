"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve their input columns. See each operator for how it handles null
or duplicate ids, duplicate rows and extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from roadledger.llm.corpus import read_table
from roadledger.llm.decontamination import drop_contaminated
from roadledger.llm.jaccard_join import drop_near_duplicates
from roadledger.llm.language_id import fit_language_model, filter_by_language
from roadledger.llm.line_dedup import drop_repeated_lines
from roadledger.llm.packing import pack_documents
from roadledger.llm.queries import default_tokenizer_file
from roadledger.storage import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no dominant language, including those that contain no letters.

    The language model is fitted on documents with a ``lang`` label. If none are labelled, every
    document that contains a letter is kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines, drop documents left blank, and recompute ``n_chars``."""
    cleaned_df = drop_repeated_lines(docs).filter(col("text").rlike(r"(?U)\S"))
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into training sequences."""
    return pack_documents(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materialising the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
