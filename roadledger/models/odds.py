"""Fatality odds ratios for a small set of accident risk factors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    weekday,
)

from roadledger.operators.constants import create_literal_df
from roadledger.operators.extract import filter_finalised
from roadledger.operators.joins import join_summaries
from roadledger.schemas import KEY

TERMS = ["intercept", "night", "weekend", "unlit", "night_unlit", "several_vehicles"]


def build_observations(
    casualties: DataFrame, details: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build the ``TERMS`` indicators and the ``fatal`` label for each accident.

    ``casualties`` has one row per key, with its earliest ``moment`` and its ``deaths``.
    """
    lighting_df = (
        filter_finalised(details)
        .groupBy(KEY)
        .agg(bool_and("ind_iluminacao").alias("lit"))
    )
    vehicle_counts_df = (
        filter_finalised(vehicles).groupBy(KEY).agg(count("*").alias("vehicles"))
    )
    is_night = ~hour("moment").between(6, 18)
    is_unlit = col("lit").eqNullSafe(False)
    terms = [
        lit(True),
        is_night,
        weekday(col("moment").cast("date")) >= 5,
        is_unlit,
        is_night & is_unlit,
        coalesce("vehicles", lit(0)) >= 2,
    ]
    return join_summaries(
        join_summaries(casualties, lighting_df), vehicle_counts_df, "left"
    ).select(
        *(term.alias(name) for term, name in zip(terms, TERMS)),
        (col("deaths") > 0).alias("fatal"),
    )


def _fit_ridge_logistic(
    features: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit coefficients by Newton's method, minimising log-loss plus half their squared L2 norm."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            trials @ np.logaddexp(0, logits)
            - events @ logits
            + coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -(features @ coefficients)))
        gradient = features.T @ (trials * probs - events) + coefficients
        hessian = (features.T * trials * probs * (1 - probs)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-3 and loss(coefficients - step) > loss(
            coefficients
        ):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-12:
            break
    return coefficients


def estimate_odds_ratios(observations_df: DataFrame) -> DataFrame:
    """Estimate each term's odds ratio by logistic regression with a unit ridge penalty.

    All terms are binary, so the counts of their at most 16 combinations are sufficient statistics.
    The data is scanned once instead of once per iteration, and the result is exact.
    """
    group_counts = (
        observations_df.groupBy(TERMS).agg(count("*"), count_if("fatal")).collect()
    )
    table = np.array(group_counts, dtype=float).reshape(-1, len(TERMS) + 2)
    features = table[:, :-2]
    trials = table[:, -2]
    events = table[:, -1]
    odds_ratios = np.exp(_fit_ridge_logistic(features, trials, events))
    return create_literal_df(
        observations_df.sparkSession,
        zip(TERMS, odds_ratios.tolist(), (trials @ features).astype(int).tolist()),
        "term string, odds_ratio double, observations bigint",
    )
