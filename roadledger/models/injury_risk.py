"""Predict the probability of injury or death from an accident's circumstances and vehicles."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    hour,
    least,
    lit,
    struct,
    try_divide,
    weekday,
)

from roadledger.functions.text import normalise_label
from roadledger.operators import incidents
from roadledger.operators.extract import filter_finalised
from roadledger.operators.involvement import filter_labelled_vehicles
from roadledger.operators.joins import join_summaries
from roadledger.operators.lookups import Recoding
from roadledger.operators.standardise import label_recoding
from roadledger.periods import Periods
from roadledger.schemas import KEY
from roadledger.sources.tables import Tables

_NUM_HASH_FEATURES = 2**13


def _encode_features(**features: Column) -> Column:
    """Encode features as an array of ``name=value`` tokens, using just the name for a null."""
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def _with_lookup_labels(
    tables: Tables, df: DataFrame, lookup_names: list[str]
) -> DataFrame:
    """Add one label column per lookup, which is null for unmatched values."""
    recodings = {name: label_recoding(name, keep_miss=False) for name in lookup_names}
    return tables.lookups.recode(df, recodings)


def _build_occurrence_features(tables: Tables, periods: Periods) -> DataFrame:
    """Return the ``day`` and the road and time features of each key's earliest occurrence."""
    incidents_df = incidents.filter_days_between(
        incidents.get_incidents(tables.occurrences), periods.first_day, periods.last_day
    )
    features = _encode_features(
        location=col("location"),
        road_profile=col("road_profile"),
        carriageway=normalise_label(col("desc_tipo_pista")),
        layout=normalise_label(col("desc_tracado_pista")),
        time=floor(hour("moment") / 3),
        weekend=weekday("day") >= 5,
    )
    earliest = F.min(struct("day", features.alias("setting"))).alias("earliest")
    labelled_df = _with_lookup_labels(
        tables, incidents_df, ["location", "road_profile"]
    )
    return labelled_df.groupBy(KEY).agg(earliest).select(*KEY, "earliest.*")


def _build_detail_features(tables: Tables) -> DataFrame:
    """Return the features of one finalised detail record per key."""
    lookup_names = ["class", "subclass", "cause", "weather", "visibility"]
    features = _encode_features(
        **{name: col(name) for name in lookup_names},
        lit=col("ind_iluminacao"),
        surface=normalise_label(col("desc_pavimento")),
    )
    labelled_df = _with_lookup_labels(
        tables, filter_finalised(tables.details), lookup_names
    )
    return labelled_df.groupBy(KEY).agg(F.max(features).alias("course"))


def _build_vehicle_features(tables: Tables) -> DataFrame:
    """Return features for each key's vehicle count and recognised vehicle types."""
    vehicle_group = normalise_label(col("desc_grupo_veic_concessionaria"))
    vehicles_df = tables.lookups.recode(
        filter_labelled_vehicles(filter_finalised(tables.vehicles)),
        {"type": Recoding("vehicle", vehicle_group, keep_miss=False)},
    )
    vehicle_types = collect_set(concat(lit("vehicle="), "type"))
    features = concat(
        _encode_features(vehicles=least(count("*"), lit(4))), vehicle_types
    )
    return vehicles_df.groupBy(KEY).agg(features.alias("traffic"))


def examples(tables: Tables, periods: Periods) -> DataFrame:
    """Build one row per accident with its ``day``, features (``facts``) and label (``harmful``).

    Features come only from the occurrence, detail and vehicle tables, never from the victims.
    """
    features_df = join_summaries(
        _build_occurrence_features(tables, periods), _build_detail_features(tables)
    )
    features_df = join_summaries(features_df, _build_vehicle_features(tables), "left")
    return incidents.add_casualty_counts(
        features_df, tables.victims, tables.lookups
    ).select(
        *KEY,
        "day",
        concat("setting", "course", coalesce("traffic", array())).alias("facts"),
        (col("injured") + col("deaths") > 0).alias("harmful"),
    )


def train(examples_df: DataFrame, before: date) -> PipelineModel:
    """Train a logistic regression on the hashed features of examples dated before ``before``.

    Feature hashing needs no vocabulary, so it tolerates unseen values. Two featureless examples,
    one per class, keep the fit defined when the training set is empty or has only one class.
    """
    history_df = examples_df.filter(col("day") < before).select("facts", "harmful")
    dummy_df = examples_df.sparkSession.range(0, 2, numPartitions=1).select(
        array(), col("id") == 1
    )
    stages = [
        HashingTF(
            inputCol="facts", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        LogisticRegression(regParam=0.003, standardization=False, maxIter=25, tol=1e-4),
    ]
    train_df = history_df.union(dummy_df).withColumn(
        "label", col("harmful").cast("double")
    )
    return Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Return each example's key, label and predicted ``probability`` of injury or death."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(examples_df).select(*KEY, "harmful", probability)


def quality(scored_df: DataFrame, num_bins: int = 1000) -> DataFrame:
    """Return one row with the example count, ROC AUC, mean probability and actual positive rate."""
    bins_df = scored_df.groupBy(floor(col("probability") * num_bins).alias("bin")).agg(
        count_if("harmful").cast("double").alias("harmful"),
        count_if(~col("harmful")).alias("harmless"),
        F.sum("probability").alias("probability"),
    )
    negatives_below = (
        F.sum("harmless").over(Window.orderBy("bin")) - col("harmless") / 2
    )
    positives = F.sum("harmful")
    negatives = F.sum("harmless")
    return bins_df.withColumn("outranked", negatives_below).agg(
        coalesce(positives + negatives, lit(0)).cast("long").alias("examples"),
        try_divide(
            F.sum(col("harmful") * col("outranked")), positives * negatives
        ).alias("auc"),
        (F.sum("probability") / (positives + negatives)).alias("mean_probability"),
        (positives / (positives + negatives)).alias("harmful_share"),
    )
