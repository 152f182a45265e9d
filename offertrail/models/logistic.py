"""Logistic regression on a few features, fitted to aggregated counts instead of individual rows."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, lit, log, rint, when

from offertrail.scale.workspace import checkpoint

_GRID_STEPS_PER_UNIT = 4
# Keeps the coefficients finite when a feature is constant or perfectly separates the classes.
_L2_PENALTY = 1e-3


def wait_features(name: str, hours: Column) -> dict[str, Column]:
    """Encode a wait time as a log duration (zero at 24 hours) and a null-or-negative indicator."""
    log_wait = when(hours >= 0, log((hours + 1) / 25))
    return {
        name: coalesce(log_wait, lit(0.0)),
        f"no_{name}": log_wait.isNull().cast("double"),
    }


def fit_log_odds(
    examples: DataFrame, label_column: str, features: Sequence[str]
) -> Column:
    """Fit the boolean ``label_column`` and return the log-odds as an expression over ``features``.

    The examples are scanned once and binned by rounded feature values. The solver iterates over
    the bins, whose number depends on the feature ranges rather than the row count. A pseudo-count
    of one per class keeps the fit well defined when there is little or no training data.
    """
    binned_features = [
        rint(col(name) * _GRID_STEPS_PER_UNIT) / _GRID_STEPS_PER_UNIT
        for name in features
    ]
    bin_counts = examples.groupBy(
        array(*binned_features).alias("cell"),
        col(label_column).cast("bigint").alias("label"),
    ).count()
    pseudo_counts = examples.sparkSession.range(0, 2, numPartitions=1).select(
        lit([0.0] * len(features)).alias("cell"),
        col("id").alias("label"),
        lit(1).alias("count"),
    )
    # A fixed row order makes the solver's floating-point sums, and so the model, deterministic.
    training_df = (
        bin_counts.unionByName(pseudo_counts)
        .repartition(1)
        .sortWithinPartitions("cell", "label", "count")
        .withColumn("features", array_to_vector("cell"))
    )
    model = LogisticRegression(weightCol="count", regParam=_L2_PENALTY, tol=1e-5).fit(
        checkpoint(training_df)
    )
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in terms), lit(model.intercept))


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))
