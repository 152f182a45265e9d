"""Bootstrap confidence intervals for the conversion rates.

Outcomes of a candidate's offers are correlated, so this is a cluster bootstrap that resamples whole
candidates. Candidates with the same five stage counts are interchangeable, so each resample is a
single multinomial draw over the distinct count profiles and no rows are duplicated.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    percentile_approx,
    pmod,
    struct,
    try_divide,
    when,
)

from offertrail.functions.columns import explode_records, integer_divide
from offertrail.functions.stages import stage_count_aggregates
from offertrail.lifecycle import DEFAULT_SEED, CONVERSION_RATES, STAGE_COLUMNS, STAGES
from offertrail.scale.workspace import checkpoint

_COUNT_COLUMNS = [stage.count_column for stage in STAGES]
# Profiles are hashed into a fixed number of shards so that samples do not depend on cluster size.
_SHARDS = 64
_DRAWS_PER_BATCH = 100


def conversion_rate_intervals(
    offers: DataFrame,
    resamples: int = 4_000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each conversion rate as a fraction, with ``low`` and ``high`` confidence bounds.

    Each offer without a candidate is its own sampling unit. A resample in which a rate's
    denominator is zero is ignored for that rate.
    """
    profiles = checkpoint(_count_profiles(offers))
    observed = profiles.agg(
        *(F.sum(col(name) * col("units")).alias(name) for name in _COUNT_COLUMNS)
    )
    totals = _bootstrap_stage_counts(profiles, resamples, seed).unionByName(
        observed, allowMissingColumns=True
    )

    tail_probability = (1 - confidence) / 2
    summaries = []
    for rate in CONVERSION_RATES:
        ratio = try_divide(rate.reached.count_column, rate.out_of.count_column)
        resampled_rate = when(isnotnull("resample"), ratio)
        # The accuracy exceeds the number of values, so these percentiles are exact.
        bounds = percentile_approx(
            resampled_rate, [tail_probability, 1 - tail_probability], 10 * resamples
        )
        observed_rate = F.max(when(isnull("resample"), ratio))
        summaries.append(
            struct(observed_rate.alias("rate"), bounds.alias("ends")).alias(rate.name)
        )
    return totals.agg(*summaries).select(
        explode_records(
            {
                "metric": rate.name,
                "rate": col(f"{rate.name}.rate"),
                "low": get(f"{rate.name}.ends", 0),
                "high": get(f"{rate.name}.ends", 1),
            }
            for rate in CONVERSION_RATES
        )
    )


def _count_profiles(offers: DataFrame) -> DataFrame:
    """Count the sampling ``units`` per distinct stage-count profile and assign each a ``shard``."""
    has_no_candidate = isnull("candidate_id")
    # Group offers without a candidate by the exact set of stages they reached.
    stage_pattern = when(
        has_no_candidate,
        concat(*(isnull(name).cast("string") for name in STAGE_COLUMNS)),
    )
    stage_counts = offers.groupBy("candidate_id", stage_pattern).agg(
        *stage_count_aggregates()
    )
    units = when(has_no_candidate, col("total_offers")).otherwise(1)
    counts_per_unit = [
        integer_divide(name, units).alias(name) for name in _COUNT_COLUMNS
    ]
    return (
        stage_counts.select(*counts_per_unit, units.alias("units"))
        .groupBy(*_COUNT_COLUMNS)
        .agg(F.sum("units").alias("units"))
        .withColumn("shard", pmod(F.hash(*_COUNT_COLUMNS), _SHARDS))
    )


def _bootstrap_stage_counts(
    profiles: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Compute the stage counts of each bootstrap resample.

    Drawing each shard's sample size and then sampling within the shard is equivalent to a single
    multinomial draw.
    """
    shard_sizes = np.zeros(_SHARDS, dtype=np.int64)
    for shard, units in profiles.groupBy("shard").sum("units").collect():
        shard_sizes[shard] = units

    def resample_shard(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        (shard,) = key
        shared_rng = np.random.default_rng(seed)
        shard_rng = np.random.default_rng([seed, 1 + shard])
        sample_sizes = shared_rng.multinomial(
            shard_sizes.sum(), shard_sizes / shard_sizes.sum(), resamples
        )[:, shard]
        pdf = pdf.sort_values(_COUNT_COLUMNS)
        probabilities = pdf["units"].to_numpy() / shard_sizes[shard]
        counts = pdf[_COUNT_COLUMNS].to_numpy()
        batches = np.split(
            sample_sizes, range(_DRAWS_PER_BATCH, resamples, _DRAWS_PER_BATCH)
        )
        resampled_counts = np.vstack(
            [shard_rng.multinomial(batch, probabilities) @ counts for batch in batches]
        )
        return pd.DataFrame(resampled_counts, columns=_COUNT_COLUMNS).assign(
            resample=range(resamples)
        )

    schema = ", ".join(f"{name} long" for name in [*_COUNT_COLUMNS, "resample"])
    shard_counts = profiles.groupBy("shard").applyInPandas(resample_shard, schema)
    return shard_counts.groupBy("resample").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
