"""Logistic regression that also has an answer where no finite estimate exists.

If a predictor separates renewed from other terms, as a category in which every term renewed,
the likelihood keeps rising while its coefficient grows without end. The other coefficients
still settle, and so does every probability: at 0 or 1 where the growing part decides, elsewhere
at a finite value. Newton's method shows this directly: once the rest has settled, its steps
are the direction in which the estimate runs away (``drift``).

Each step needs one gradient and one matrix of second derivatives. Spark sums both over the
grouped design rows; only these few numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.operators.model import Z_95, Design, aliased_columns, gram_matrix

MAX_STEPS = 26
"""A diverging log-odds grows by about 1 a step, so it is beyond any finite estimate by then."""

SETTLED = 1e-8
DRIFTING = 1e-4
FAR = 1000.0
"""Steps along the drift after which its rows' probabilities are 0 or 1."""


@dataclass
class LimitFit:
    """Coefficients in design order; ``estimate`` of an aliased one is NaN.

    ``drift`` is not 0 where the coefficient grows without end.
    """

    names: list[str]
    estimate: np.ndarray
    std_error: np.ndarray
    drift: np.ndarray

    def scores(self) -> list[float]:
        """Coefficients whose linear predictor gives each row's limiting probability."""
        return np.nan_to_num(self.estimate + FAR * self.drift).tolist()


def _derivatives(design: Design, kept: list[int], mean: np.ndarray, scale: np.ndarray, b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Deviance, gradient and information at ``b``, for centred and scaled columns."""
    size = len(b)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            columns = [np.asarray(batch.column(i)) for i in range(batch.num_columns)]
            x = np.column_stack([np.ones(len(batch)), *columns[:-2]])
            x = (x - mean) / scale
            y, w = columns[-2:]
            eta = x @ b
            p = 1 / (1 + np.exp(-np.clip(eta, -700, 700)))
            loss = np.logaddexp(0, np.where(y > 0, -eta, eta))
            info = (x * (w * p * (1 - p))[:, None]).T @ x
            total += np.concatenate([[2 * (w * loss).sum()], x.T @ (w * (y - p)), info.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    used = [design.columns[i - 1] for i in kept if i]
    sums = design.rows.select(*used, "renewed", "w").mapInArrow(add, "place long, value double")
    values = np.zeros(1 + size + size * size)
    for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
        values[row["place"]] = row["value"]
    return float(values[0]), values[1 : size + 1], values[size + 1 :].reshape(size, size)


def fit_limits(design: Design) -> LimitFit:
    """Unpenalised maximum-likelihood logit of ``design``, or its limit.

    Constant columns and linear combinations of earlier ones are aliased. Without rows, all
    columns are.
    """
    gram = gram_matrix(design)
    kept = [i for i, a in enumerate(aliased_columns(gram)) if not a]
    estimate, error = (np.full(len(design.names), np.nan) for _ in range(2))
    drift = np.zeros(len(design.names))
    if not kept:
        return LimitFit(design.names, estimate, error, drift)
    mean = gram[0, kept] / gram[0, 0]
    scale = np.sqrt(np.maximum(np.diag(gram)[kept] / gram[0, 0] - mean**2, 1e-300))
    mean[0], scale[0] = 0.0, 1.0

    b, step = np.zeros(len(kept)), np.zeros(len(kept))
    best, gradient, info = _derivatives(design, kept, mean, scale, b)
    settled = False
    for _ in range(MAX_STEPS):
        step = np.linalg.lstsq(info, gradient, rcond=1e-15)[0]
        share = 1.0
        while True:
            found = _derivatives(design, kept, mean, scale, b + share * step)
            if found[0] <= best + 1e-9 * (1 + abs(best)) or share < 1e-3:
                break
            share /= 2
        b = b + share * step
        best, gradient, info = found
        settled = bool(np.abs(step).max() < SETTLED)
        if settled:
            break

    # Back to the columns as they are: slopes shrink by the scale, the intercept takes the means.
    back = np.diag(1 / scale)
    back[0, 1:] = -mean[1:] / scale[1:]
    inverse = np.linalg.inv(info) if settled else np.linalg.pinv(info, rcond=1e-8, hermitian=True)
    estimate[kept] = back @ b
    error[kept] = np.sqrt(np.maximum(np.diag(back @ inverse @ back.T), 0))
    if not settled:
        away = back @ step
        drift[kept] = np.where(np.abs(away) > DRIFTING, away, 0)
    return LimitFit(design.names, estimate, error, drift)


def finite_odds_ratios(spark: SparkSession, fit: LimitFit) -> DataFrame:
    """Odds ratio per term with Wald 95% bounds, null for aliased terms and those without a finite estimate."""
    rows = []
    for name, b, se, away in zip(fit.names, fit.estimate, fit.std_error, fit.drift, strict=True):
        known = np.isfinite(b) and away == 0
        rows.append((name, *((float(np.exp(b + z * se)) for z in (0, -Z_95, Z_95)) if known else (None,) * 3)))
    return spark.createDataFrame(rows, "term string, odds_ratio double, lower double, upper double")
