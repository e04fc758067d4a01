"""Text classifier that predicts an accident's class from its description."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, length, lit, struct, when

from roadledger.functions.text import NOT_REPORTED
from roadledger.operators.extract import filter_finalised
from roadledger.operators.lookups import Lookups
from roadledger.operators.standardise import label_recoding
from roadledger.schemas import KEY

_DESCRIPTION_COLUMNS = [
    "desc_sequencia",
    "desc_sequencia_detalhe",
    *(f"desc_detalhe_nivel{level}" for level in range(1, 7)),
]
_NUM_HASH_FEATURES = 2**13


def build_examples(
    details_df: DataFrame, lookups: Lookups, hold_out_every: int = 5
) -> DataFrame:
    """Return each key's longest ``description``, ``known_class`` (if any) and ``held_out`` flag."""
    class_recoding = label_recoding("class", keep_miss=False)
    labelled_df = lookups.recode(
        filter_finalised(details_df), {"class": class_recoding}
    )
    description = concat_ws(" ", *_DESCRIPTION_COLUMNS)
    longest_description = F.max(struct(length(description), description.alias("text")))[
        "text"
    ]
    return labelled_df.groupBy(KEY).agg(
        longest_description.alias("description"),
        F.min(when(col("class") != NOT_REPORTED, col("class"))).alias("known_class"),
        (col("num_ocorrencia") % hold_out_every == 0).alias("held_out"),
    )


def train(examples_df: DataFrame) -> PipelineModel | None:
    """Train a Naive Bayes text classifier on the labelled examples outside the holdout set.

    Fitting takes a single counting pass. Returns ``None`` if there are no training examples.
    """
    train_df = examples_df.filter(~col("held_out") & col("known_class").isNotNull())
    # Safe to collect: the number of classes is bounded by the size of the lookup table.
    classes = sorted(
        row[0] for row in train_df.select("known_class").distinct().collect()
    )
    if not classes:
        return None
    label_indexer = StringIndexerModel.from_labels(classes, "known_class", "label")
    stages = [
        RegexTokenizer(
            inputCol="description",
            outputCol="words",
            gaps=False,
            pattern=r"[\p{L}\p{M}\p{N}]+",
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
        IndexToString(
            inputCol="prediction", outputCol="predicted_class", labels=classes
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict(model: PipelineModel | None, examples_df: DataFrame) -> DataFrame:
    """Return the key, ``known_class`` and ``predicted_class`` of each example."""
    if model is None:
        predictions_df = examples_df.withColumn(
            "predicted_class", lit(None).cast("string")
        )
    else:
        predictions_df = model.transform(examples_df)
    return predictions_df.select(*KEY, "known_class", "predicted_class")


def evaluate(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the number of labelled examples and the accuracy on them."""
    is_correct = col("predicted_class").eqNullSafe(col("known_class"))
    return predictions_df.filter(col("known_class").isNotNull()).agg(
        count("*").alias("examples"), avg(is_correct.cast("double")).alias("accuracy")
    )
