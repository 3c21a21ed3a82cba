"""Sparse least squares by conjugate gradients on the normal equations."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import (
    materialize,
    materialize_step,
    materialize_as_parquet,
)
from zonesense.cluster.frames import aggregate_by, union_by_name, choose_partition_count
from zonesense.cluster.skew import lookup
from zonesense.functions.numeric import double_literal

# The solver has stalled after this many consecutive iterations without a new lowest gradient max-norm.
STALL_STEPS = 50
MIN_BLOCK_ENTRIES = 10_000
MAX_BLOCK_ENTRIES = 200_000

_PRECONDITIONED_GRADIENT = "coalesce(try_divide(slope, diagonal), 0D)"


def solve_sparse_least_squares(entries: DataFrame, tolerance: float) -> DataFrame:
    """Return ``(variable, value)`` for the free variables, minimising the sum of squared residuals.

    ``entries`` holds a sparse matrix M as rows of ``(equation, variable, coefficient, given)``, where ``given`` is the
    value of a fixed variable and null for a free one. Iteration stops when the gradient's max-norm is at most
    ``tolerance``. M'M is never formed, since its size is quadratic in the length of an equation. The solver uses the
    recurrences of Chronopoulos and Gear (1989), which need one global reduction per iteration instead of two, with a
    Jacobi (diagonal) preconditioner. If it stalls, it raises ``ArithmeticError`` rather than return an unconverged
    solution.
    """
    entries = materialize(entries)
    free_entries = materialize_as_parquet(entries.filter("given IS NULL").drop("given"))
    matrix = _BlockedMatrix(free_entries)

    def sum_by_variable(*dfs: DataFrame) -> DataFrame:
        combined = union_by_name(dfs)
        return aggregate_by(
            combined,
            ["variable"],
            *(f"sum({name}) AS {name}" for name in combined.columns[1:]),
        )

    rhs = aggregate_by(
        entries, ["equation"], "-coalesce(sum(coefficient * given), 0D) AS total"
    )
    state = materialize(
        sum_by_variable(
            _multiply_by_transpose(
                free_entries, rhs, "slope", "coefficient * coefficient AS diagonal"
            )
        )
    )
    # slope is the negative gradient and pull is its preconditioned form. bent_<vector> is M'M times that vector.
    state = state.selectExpr(
        "*", "0D AS value", "0D AS direction", "0D AS bent_direction"
    )
    step_size = 1.0
    previous_norm = math.inf
    best = (math.inf, 0)
    for step in count():
        state = materialize_step(
            sum_by_variable(
                state,
                matrix.bent(
                    state.selectExpr("variable", f"{_PRECONDITIONED_GRADIENT} AS pull")
                ),
            ),
            step,
        )
        totals = state.selectExpr(
            "max(abs(slope))",
            f"sum({_PRECONDITIONED_GRADIENT} * slope)",
            f"sum({_PRECONDITIONED_GRADIENT} * bent_pull)",
        )
        max_gradient, norm, curvature = totals.first()
        if max_gradient is None or max_gradient <= tolerance:
            break
        if not math.isfinite(norm):
            raise ArithmeticError(
                "the least-squares system holds a value that is not finite"
            )
        if (
            step - (best := min(best, (max_gradient, step)))[1] >= STALL_STEPS
            or not curvature
        ):
            raise ArithmeticError(
                f"the least-squares search stalled at a slope of {best[0]:g}, above {tolerance:g}"
            )
        beta, previous_norm = norm / previous_norm, norm
        step_size = norm / (curvature - beta * norm / step_size)
        state = _step_downhill(state, beta, step_size)
    return state.select("variable", "value")


class _BlockedMatrix:
    """M partitioned into blocks of whole equations, so one task applies both M and M' and emits one value per variable.

    Equations with more than ``MIN_BLOCK_ENTRIES`` entries stay in row form, so joins distribute them across tasks.
    """

    def __init__(self, entries: DataFrame) -> None:
        lengths = aggregate_by(entries, ["equation"], "count(*) AS length")
        long_equations = materialize_as_parquet(
            lengths.filter(f"length > {MIN_BLOCK_ENTRIES}").select("equation")
        )
        self._long = (
            None
            if long_equations.isEmpty()
            else materialize_as_parquet(
                lookup(entries, long_equations, ["equation"], "left_semi")
            )
        )
        self._count = choose_partition_count(
            entries.sparkSession,
            entries.count(),
            least=MIN_BLOCK_ENTRIES,
            most=MAX_BLOCK_ENTRIES,
        )
        partitioned = lookup(
            entries, long_equations, ["equation"], "left_anti"
        ).repartitionByRange(self._count, "equation")
        cells_expr = "sort_array(collect_list(struct(equation, variable, double(coefficient) AS coefficient))) AS cells"
        blocks = aggregate_by(
            partitioned.selectExpr("*", "spark_partition_id() AS block"),
            ["block"],
            cells_expr,
        )
        self._blocks = materialize(
            blocks.select(
                "block", "cells.equation", "cells.variable", "cells.coefficient"
            )
        )
        self._places = materialize_as_parquet(
            self._blocks.selectExpr(
                "block", "explode(array_distinct(variable)) AS variable"
            )
        )

    def bent(self, pulls: DataFrame) -> DataFrame:
        """Multiply the vector ``(variable, pull)`` by M'M, returning partial sums as ``(variable, bent_pull)`` rows."""
        cogroup_inputs = self._blocks, lookup(
            self._places, pulls, ["variable"], "inner"
        )
        blocks, block_vectors = (
            df.repartitionById(self._count, "block").groupBy("block")
            for df in cogroup_inputs
        )
        schema = f"variable {pulls.schema['variable'].dataType.simpleString()}, bent_pull double"
        block_products = blocks.cogroup(block_vectors).applyInArrow(
            _apply_block_normal_matrix, schema
        )
        if self._long is None:
            return block_products
        terms = lookup(self._long, pulls, ["variable"], "inner")
        equation_totals = aggregate_by(
            terms, ["equation"], "sum(coefficient * pull) AS total"
        )
        return union_by_name(
            [
                block_products,
                _multiply_by_transpose(self._long, equation_totals, "bent_pull"),
            ]
        )


def _apply_block_normal_matrix(block: pa.Table, pulls: pa.Table) -> pa.Table:
    equations, variables, coefficients = (
        pc.list_flatten(block[name]) for name in ("equation", "variable", "coefficient")
    )
    row_indices = pc.index_in(equations, pc.unique(equations)).to_numpy()
    column_indices = pc.index_in(variables, pulls["variable"]).to_numpy()
    weights = coefficients.to_numpy()
    equation_totals = np.bincount(
        row_indices, weights * pulls["pull"].to_numpy()[column_indices]
    )
    product = np.bincount(
        column_indices, weights * equation_totals[row_indices], pulls.num_rows
    )
    return pa.table({"variable": pulls["variable"], "bent_pull": product})


def _multiply_by_transpose(
    entries: DataFrame, equation_totals: DataFrame, name: str, *others: str
) -> DataFrame:
    terms = lookup(entries, equation_totals, ["equation"], "inner")
    return terms.selectExpr("variable", f"coefficient * total AS {name}", *others)


def _step_downhill(state: DataFrame, carry: float, step_size: float) -> DataFrame:
    """Update the search direction, with ``carry`` as the conjugate gradient beta, and move ``step_size`` along it."""
    direction = f"({_PRECONDITIONED_GRADIENT} + {double_literal(carry)} * direction)"
    direction_product = f"(bent_pull + {double_literal(carry)} * bent_direction)"
    return state.selectExpr(
        "variable",
        "diagonal",
        f"slope - {double_literal(step_size)} * {direction_product} AS slope",
        f"value + {double_literal(step_size)} * {direction} AS value",
        f"{direction} AS direction",
        f"{direction_product} AS bent_direction",
    )
