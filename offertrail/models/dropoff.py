"""Estimate the effects of creation month, weekday and email domain on each funnel step.

Each step has a logistic regression with an intercept and one coefficient per factor level. It
minimises the total log loss plus an L2 penalty of half the sum of the squared coefficients; the
intercept is not penalised.

Months and weekdays have low cardinality, but the number of domains is unbounded. With the calendar
coefficients fixed, however, each domain coefficient is a one-dimensional problem. Each task
therefore solves for its own domains and returns only its partial gradient and Hessian for a Newton
update of the calendar coefficients.
"""

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exp,
    get,
    isnotnull,
    lit,
    struct,
)

from offertrail.functions.columns import explode_records, label_at, all_not_null
from offertrail.functions.times import month_label
from offertrail.lifecycle import CREATED, STAGE_TRANSITIONS
from offertrail.operators.candidates import with_email_domain
from offertrail.scale.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Layout of each step's calendar coefficients: intercept, weekdays 1 to 7, then months.
_WEEKDAYS = 7
_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error is about the square of this.
_CONVERGENCE_TOLERANCE = 1e-4


def dropoff_drivers(offers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Estimate the odds ratio of reaching each next stage by month, weekday and email domain.

    Each step is fitted on the offers that have a creation time and reached the previous stage.
    Steps where all or none of those offers advanced are omitted.
    """
    cells = checkpoint(_count_cells(offers, candidates))
    steps = (
        cells.groupBy("step")
        .agg(*_sum_aggregates(), collect_set("month").alias("months"))
        .filter("advanced > 0 AND advanced < offers")
        .collect()
    )
    months = sorted({month for step in steps for month in step.months})
    month_slot = (
        array_position(lit(months).cast("array<string>"), col("month")) + _WEEKDAYS
    )
    cells = cells.filter(col("step").isin([step.step for step in steps]))
    cells = cells.withColumn("month_slot", month_slot)
    domains = cells.groupBy("step", "email_domain").agg(
        *_sum_aggregates(),
        collect_list(struct("weekday", "month_slot", "offers", "advanced")).alias(
            "cells"
        ),
    )

    calendar = np.zeros((len(STAGE_TRANSITIONS), 1 + _WEEKDAYS + len(months)))
    for step in steps:
        calendar[step.step, 0] = np.log(step.advanced / (step.offers - step.advanced))
    domains = checkpoint(domains)
    calendar = _fit_calendar_coefficients(domains.select("step", "cells"), calendar)

    levels = _calendar_levels(cells, calendar).unionByName(
        _domain_levels(domains, calendar)
    )
    stage = label_at(
        col("step") + 1, [to_stage.name for _, to_stage in STAGE_TRANSITIONS]
    ).alias("stage")
    odds_ratio = exp("coefficient").alias("odds_ratio")
    return levels.select(stage, "factor", "level", "offers", "advanced", odds_ratio)


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("offers", "advanced")]


def _count_cells(offers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the offers that entered and passed each step, per combination of factor levels."""
    outcomes = explode_records(
        {
            "step": step,
            "entered": isnotnull(from_stage.column),
            "passed": isnotnull(to_stage.column),
        }
        for step, (from_stage, to_stage) in enumerate(STAGE_TRANSITIONS)
    )
    calendar_columns = {
        "month": month_label(CREATED.column),
        "weekday": F.weekday(CREATED.column) + 1,
    }
    return (
        with_email_domain(offers.filter(all_not_null(CREATED.column)), candidates)
        .withColumns(calendar_columns)
        .select("email_domain", *calendar_columns, outcomes)
        .filter("entered")
        .groupBy("step", "email_domain", *calendar_columns)
        .agg(count("*").alias("offers"), count_if("passed").alias("advanced"))
    )


def _fit_calendar_coefficients(domains: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Fit all funnel steps at once with damped Newton's method, one Spark job per iteration."""
    num_steps, num_coefficients = calendar.shape
    penalty = np.diag([0.0] + [1.0] * (num_coefficients - 1))
    for _ in range(_MAX_ITERATIONS):
        partial_sums = domains.mapInArrow(
            partial(_partial_gradients_and_hessians, calendar),
            "slot long, value double",
        )
        totals = np.zeros((num_steps, num_coefficients + 1, num_coefficients))
        for slot, value in partial_sums.groupBy("slot").sum("value").collect():
            totals.flat[slot] = value
        gradient = totals[:, 0] + calendar @ penalty
        hessian = totals[:, 1:] + penalty
        # A step without rows has a singular Hessian; a unit diagonal gives it a zero update.
        hessian[hessian[:, 0, 0] == 0, 0, 0] = 1.0
        update = np.linalg.solve(hessian, -gradient[..., None])[..., 0]
        max_update = np.abs(update).max(axis=1, keepdims=True)
        calendar = calendar + update / np.maximum(max_update, 1.0)
        if max_update.max() < _CONVERGENCE_TOLERANCE:
            return calendar
    raise ArithmeticError(
        f"The drop-off models did not converge in {_MAX_ITERATIONS} iterations."
    )


def _calendar_levels(cells: DataFrame, calendar: np.ndarray) -> DataFrame:
    weekday = col("weekday")
    levels = explode_records(
        [
            {"factor": "month", "level": col("month"), "slot": col("month_slot")},
            {"factor": "weekday", "level": weekday.cast("string"), "slot": weekday},
        ]
    )
    flat_index = (col("step") * calendar.shape[1] + col("slot")).cast("int")
    return (
        cells.select("step", "offers", "advanced", levels)
        .groupBy("step", "factor", "level", "slot")
        .agg(*_sum_aggregates())
        .withColumn("coefficient", get(lit(calendar.ravel()), flat_index))
        .drop("slot")
    )


def _domain_levels(domains: DataFrame, calendar: np.ndarray) -> DataFrame:
    schema = (
        "step int, email_domain string, offers long, advanced long, coefficient double"
    )
    fitted_domains = domains.mapInArrow(partial(_with_coefficients, calendar), schema)
    levels = fitted_domains.withColumnRenamed("email_domain", "level")
    return levels.withColumn("factor", lit("email_domain"))


class _DomainSolution(NamedTuple):
    """Fitted coefficients for a batch of domains. All other fields have one entry per cell."""

    coefficients: np.ndarray
    domain: np.ndarray
    slots: np.ndarray
    residual: np.ndarray
    weight: np.ndarray


def _solve_domains(calendar: np.ndarray, batch: pa.RecordBatch) -> _DomainSolution:
    domain_index = pc.list_parent_indices(batch["cells"]).to_numpy()
    fields = batch["cells"].flatten().flatten()
    weekday, month_slot, offers, advanced = (field.to_numpy() for field in fields)
    slots = np.stack([np.zeros_like(month_slot), weekday, month_slot], axis=1)
    offset = calendar[batch["step"].to_numpy()[domain_index, None], slots].sum(axis=1)

    # The gradient of a domain's loss increases with its coefficient, so bisection finds its root.
    coefficients = np.zeros(len(batch))
    for step_size in 2.0 ** np.arange(5, -45, -1):
        probability = 1 / (1 + np.exp(-offset - coefficients[domain_index]))
        residual = offers * probability - advanced
        coefficients -= step_size * np.sign(
            np.bincount(domain_index, residual) + coefficients
        )
    return _DomainSolution(
        coefficients,
        domain_index,
        slots,
        residual,
        offers * probability * (1 - probability),
    )


def _with_coefficients(
    calendar: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coefficients = pa.array(_solve_domains(calendar, batch).coefficients)
        yield batch.drop_columns("cells").append_column("coefficient", coefficients)


def _partial_gradients_and_hessians(
    calendar: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's gradient (first row) and Hessian (other rows) per step, flattened."""
    num_steps, num_coefficients = calendar.shape
    partial_sums = np.zeros((num_steps, num_coefficients + 1, num_coefficients))
    for batch in batches:
        solution = _solve_domains(calendar, batch)
        step = batch["step"].to_numpy()
        slots = solution.slots
        cell_step = step[solution.domain, None]
        np.add.at(partial_sums, (cell_step, 0, slots), solution.residual[:, None])
        for row in slots.T:
            np.add.at(
                partial_sums,
                (cell_step, 1 + row[:, None], slots),
                solution.weight[:, None],
            )

        # Eliminate the domain coefficients from the system by taking the Schur complement.
        cross_hessian = np.zeros((len(batch), num_coefficients))
        np.add.at(
            cross_hessian, (solution.domain[:, None], slots), solution.weight[:, None]
        )
        domain_gradient = (
            np.bincount(solution.domain, solution.residual) + solution.coefficients
        )
        multipliers = np.column_stack([domain_gradient, cross_hessian]) / (
            cross_hessian[:, :1] + 1
        )
        for index in range(num_steps):
            partial_sums[index] -= (
                multipliers[step == index].T @ cross_hessian[step == index]
            )
    nonzero_slots = np.flatnonzero(partial_sums)
    yield pa.record_batch(
        {"slot": nonzero_slots, "value": partial_sums.flat[nonzero_slots]}
    )
