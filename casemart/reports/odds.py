"""Probabilities that an open complaint is eventually resolved or rejected.

Each area's observed transitions are modeled as a Markov chain with absorbing closed statuses. The
transition matrix fits in one row, with a column per cell, and is solved with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from casemart.catalog import job
from casemart.functions.vocabulary import (
    OPEN_STATUSES,
    REJECTED,
    RESOLVED,
    STATUSES,
    postcode,
)
from casemart.reports.moves import filter_recognized_steps, get_status_transitions
from casemart.sources.tables import keyed, read_tables

# Absorbing state for paths that can never reach a closed status.
STUCK = "stuck"
TARGETS = (*STATUSES, STUCK)


@job
def status_outcome_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the probabilities of eventual resolution and rejection per area and open status."""
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    matrices = _build_transition_matrices(complaints, steps)
    for status in OPEN_STATUSES:
        matrices = _eliminate_state(matrices, status)

    def build_outcome_struct(status: str) -> Column:
        return struct(
            lit(status).alias("status"),
            col(_weight_column_name(status, "any")).alias("moves"),
            col(_weight_column_name(status, RESOLVED)).alias("p_resolved"),
            col(_weight_column_name(status, REJECTED)).alias("p_rejected"),
        )

    return matrices.select(
        "postcode", inline(array(*map(build_outcome_struct, OPEN_STATUSES)))
    ).filter("moves > 0")


def _weight_column_name(source: str, target: str) -> str:
    """Return the name of the column holding the transition weight from `source` to `target`."""
    return f"{source}_to_{target}".replace(" ", "_")


def _build_transition_matrices(complaints: DataFrame, steps: DataFrame) -> DataFrame:
    """Build one matrix per postcode. Transitions are pre-aggregated to avoid hot keys in the join."""
    transitions = get_status_transitions(filter_recognized_steps(steps)).filter(
        col("from_status").isin(*OPEN_STATUSES)
    )
    transition_counts = transitions.groupBy(
        "complaint_id", "from_status", "to_status"
    ).count()
    areas = keyed(complaints, "complaint_id", postcode().alias("postcode"))

    def sum_transitions(source: str, target: str) -> Column:
        condition = f"from_status = '{source}' AND '{target}' IN (to_status, 'any')"
        return expr(f"sum(if({condition}, count, 0))").alias(
            _weight_column_name(source, target)
        )

    cells = (
        sum_transitions(source, target)
        for source in OPEN_STATUSES
        for target in (*TARGETS, "any")
    )
    return transition_counts.join(areas, "complaint_id").groupBy("postcode").agg(*cells)


def _eliminate_state(matrices: DataFrame, status: str) -> DataFrame:
    """Eliminate `status` by redistributing its incoming weights over its outgoing transitions.

    Once all open statuses are eliminated, the weights are the absorption probabilities. Only
    non-negative numbers are added, so an unreachable outcome has a probability of exactly 0.
    """
    exit_states = [target for target in TARGETS if target != status]
    total_exit_weight = " + ".join(
        _weight_column_name(status, target) for target in exit_states
    )
    exit_probs = {}
    updated_weights = {
        _weight_column_name(source, status): lit(0.0) for source in OPEN_STATUSES
    }
    for target in exit_states:
        exit_column = _weight_column_name(status, target)
        default_prob = int(target == STUCK)
        exit_probs[exit_column] = expr(
            f"coalesce(try_divide({exit_column}, {total_exit_weight}), {default_prob})"
        )
        for source in OPEN_STATUSES:
            if source != status:
                direct_column = _weight_column_name(source, target)
                incoming_column = _weight_column_name(source, status)
                updated_weights[direct_column] = expr(
                    f"{direct_column} + {incoming_column} * {exit_column}"
                )
    return matrices.withColumns(exit_probs).withColumns(updated_weights)
