"""L2-regularised logistic regression, fitted by Newton's method on aggregates computed by the executors.

The intercept is regularised like the weights. MLlib has no setting for that, and it zeroes the
coefficient of a constant column added as a workaround. With 23 coefficients the Hessian is tiny, so a
fit needs only about ten passes over the data, which all models in a grid search share.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.values import double
from cardsift.operators.arrays import to_matrix
from cardsift.runtime import materialize, temporary_scratch
from cardsift.schema import FEATURES, LABEL
from cardsift.sources.parts import LARGE_CELL_PARQUET_OPTIONS

# A fit has converged when the next step's expected decrease is at most this fraction of the objective.
TOLERANCE = 1e-9
# Above this many tasks, partial sums are aggregated on the cluster before being collected to the driver.
DIRECT_SUM_TASKS = 256

_N_TERMS = len(FEATURES) + 1
_GRADIENT_SLICE = slice(3, 3 + _N_TERMS)
_HESSIAN_SLICE = slice(_GRADIENT_SLICE.stop, _GRADIENT_SLICE.stop + _N_TERMS**2)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature, in ``FEATURES`` order."""

    family: ClassVar[str] = "logistic"

    intercept: float
    weights: tuple[float, ...]

    def probability(self, features: Mapping[str, str]) -> Column:
        """Build the fraud probability column in native SQL from the feature expressions."""
        terms = " + ".join(
            f"{double(weight)} * ({features[name]})"
            for name, weight in zip(FEATURES, self.weights)
        )
        return F.expr(f"1 / (1 + exp(-({double(self.intercept)} + ({terms}))))")

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the fraud probability for each row of a feature matrix."""
        with np.errstate(over="ignore"):
            return 1 / (
                1 + np.exp(-(self.intercept + features @ np.array(self.weights)))
            )


class LogisticProblem(NamedTuple):
    """Settings for one fit: ``c`` is the inverse regularisation strength; ``parts`` selects splits (None for all)."""

    c: float = 1.0
    max_iter: int = 200
    parts: tuple[int, ...] | None = None


class LogisticFit(NamedTuple):
    """A fitted model with its training row counts and objective value."""

    model: LogisticModel
    n_rows: int
    n_frauds: int
    objective: float


def fit_logistic(df: DataFrame, c: float = 1.0, max_iter: int = 200) -> LogisticFit:
    """Minimise ``(|w|^2 + b^2) / 2 + c * sum of log losses`` over labelled rows with finite features."""
    (fit,) = fit_logistic_models(df, [LogisticProblem(c, max_iter)])
    if fit.n_frauds in (0, fit.n_rows):
        raise ValueError(
            f"Training needs both classes, but {fit.n_frauds} of {fit.n_rows} rows are fraud"
        )
    return fit


def fit_logistic_models(
    df: DataFrame, problems: Sequence[LogisticProblem], part: str = "0"
) -> list[LogisticFit]:
    """Fit several models in shared passes. ``part`` is SQL for the integer split ID in ``LogisticProblem.parts``."""
    solvers = [_NewtonSolver(problem) for problem in problems]
    training_df = df.selectExpr(
        *FEATURES, "1 AS constant", LABEL, f"int({part}) AS part"
    )
    with temporary_scratch(df.sparkSession):
        # Caching would retain the lineage, and every task of every pass would report the upstream plan's metrics.
        blocks = materialize(
            training_df.mapInArrow(
                _pack_batches, "is_flag binary, flags binary, doubles binary"
            ),
            LARGE_CELL_PARQUET_OPTIONS,
        )
        has_many_tasks = blocks.rdd.getNumPartitions() > DIRECT_SUM_TASKS
        while active_solvers := [solver for solver in solvers if not solver.is_done]:
            # Deduplicate trials (e.g. from problems that differ only in max_iter) so each is aggregated once.
            trials = list(dict.fromkeys(solver.trial for solver in active_solvers))
            sums = dict(zip(trials, _sum_over(blocks, trials, has_many_tasks)))
            for solver in active_solvers:
                solver.advance(sums[solver.trial])
    return [solver.best for solver in solvers]


class _Trial(NamedTuple):
    parts: tuple[int, ...] | None
    coefficients: tuple[float, ...]


class _NewtonSolver:
    """Solver state for one problem between passes. Backtracks by halving any step that increases the objective."""

    def __init__(self, problem: LogisticProblem) -> None:
        self.problem = problem
        self.best: LogisticFit | None = None
        self.is_done = False
        self._point = self._step = self._gradient = np.zeros(_N_TERMS)
        self._n_passes = 0

    @property
    def trial(self) -> _Trial:
        return _Trial(self.problem.parts, tuple((self._point + self._step).tolist()))

    def advance(self, sums: np.ndarray) -> None:
        c = self.problem.c
        point = self._point + self._step
        n_rows, n_frauds, loss = sums[:3]
        objective = float(point @ point / 2 + c * loss)
        if self.best is None or objective <= self.best.objective:
            *weights, intercept = point.tolist()
            self.best = LogisticFit(
                LogisticModel(intercept, tuple(weights)),
                int(n_rows),
                int(n_frauds),
                objective,
            )
            self._gradient = point + c * sums[_GRADIENT_SLICE]
            hessian = np.eye(_N_TERMS) + c * sums[_HESSIAN_SLICE].reshape(
                _N_TERMS, _N_TERMS
            )
            self._point, self._step = point, -np.linalg.solve(hessian, self._gradient)
        else:
            self._step = self._step / 2
        self._n_passes += 1
        expected_decrease = -self._gradient @ self._step / 2
        self.is_done = (
            expected_decrease <= TOLERANCE * self.best.objective
            or self._n_passes > self.problem.max_iter
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row to avoid row conversion in later passes. 0/1 columns use one byte per value."""
    for batch in batches:
        block = to_matrix(batch.columns).T
        is_flag = ((block == 0) | (block == 1)).all(axis=1)
        packed = {
            "is_flag": is_flag,
            "flags": block[is_flag].astype(bool),
            "doubles": block[~is_flag],
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in packed.items()}
        )


def _unpack_batch(is_flag: bytes, flags: bytes, doubles: bytes) -> np.ndarray:
    """Unpack a batch into a matrix of shape ``(n_columns, n_rows)``."""
    is_flag = np.frombuffer(is_flag, bool)
    n_rows = len(flags) // is_flag.sum()
    block = np.empty((len(is_flag), n_rows))
    block[is_flag] = np.frombuffer(flags, bool).reshape(-1, n_rows)
    block[~is_flag] = np.frombuffer(doubles).reshape(-1, n_rows)
    return block


def _sum_over(
    blocks: DataFrame, trials: Sequence[_Trial], has_many_tasks: bool
) -> np.ndarray:
    """Sum the row count, fraud count, loss, gradient and Hessian over all blocks for each trial."""
    shape = (len(trials), _HESSIAN_SLICE.stop)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for packed in batch.to_pylist():
                block = _unpack_batch(**packed)
                subsets = {
                    parts: (
                        block
                        if parts is None
                        else block.compress(np.isin(block[-1], parts), axis=1)
                    )
                    for parts in {trial.parts for trial in trials}
                }
                sums += [
                    _block_sums(subsets[trial.parts], np.array(trial.coefficients))
                    for trial in trials
                ]
        yield pa.record_batch({"slot": np.arange(sums.size), "total": sums.ravel()})

    totals_df = blocks.mapInArrow(aggregate_partition, "slot bigint, total double")
    if has_many_tasks:
        totals_df = totals_df.groupBy("slot").sum("total")
    slots, values = (column.to_numpy() for column in totals_df.toArrow().columns)
    return np.bincount(slots, values, minlength=shape[0] * shape[1]).reshape(shape)


def _block_sums(block: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    terms, label = block[:_N_TERMS], block[_N_TERMS]
    margin = coefficients @ terms
    exp_neg_abs_margin = np.exp(-np.abs(margin))
    loss = np.log1p(exp_neg_abs_margin) + (np.maximum(margin, 0) - label * margin)
    probability = np.where(margin > 0, 1, exp_neg_abs_margin) / (1 + exp_neg_abs_margin)
    weighted_terms = terms * (np.sqrt(exp_neg_abs_margin) / (1 + exp_neg_abs_margin))
    gradient = terms @ (probability - label)
    hessian = weighted_terms @ weighted_terms.T
    return np.concatenate(
        [[len(label), label.sum(), loss.sum()], gradient, hessian.ravel()]
    )
