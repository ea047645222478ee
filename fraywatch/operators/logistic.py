"""Logistic regression on one feature, exact to the optimum: damped Newton steps over distributed sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sums(rows: DataFrame, a: float, b: float, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian at ``(a, b)``, in one pass that returns one row."""
    z = F.col("x") * F.lit(a) + F.lit(b)
    far = F.exp(-F.abs(z))
    p = F.when(z >= 0, 1 / (1 + far)).otherwise(far / (1 + far))
    spread = far / ((1 + far) * (1 + far))
    miss = p - F.col("label")
    loss = F.greatest(z, F.lit(0.0)) - z * F.col("label") + F.log1p(far)
    r = rows.agg(F.avg(loss), F.avg(miss * F.col("x")), F.avg(miss), F.avg(spread * F.col("x") * F.col("x")),
                 F.avg(spread * F.col("x")), F.avg(spread)).first()
    gradient = np.array([r[1] + 2 * penalty * a, r[2]])
    hessian = np.array([[r[3] + 2 * penalty, r[4]], [r[4], r[5]]])
    return r[0] + penalty * a * a, gradient, hessian


def fit_logistic(rows: DataFrame, penalty: float = 1e-5, tolerance: float = 1e-9, steps: int = 200) -> tuple[float, float] | None:
    """``(a, b)`` of ``P(1) = 1 / (1 + exp(-(a x + b)))`` with the least mean cross-entropy plus ``penalty × a²``.

    ``rows`` has ``x`` and ``label`` (0 or 1) and is read once per step, so store it first.  The feature is centred and
    scaled while fitting, which changes no result.  None if a label is missing: there is no optimum then.
    """
    rows = rows.filter("x IS NOT NULL AND label IN (0, 1)")
    s = rows.agg(F.avg("x"), F.stddev_pop("x"), F.min("label"), F.max("label")).first()
    if s[2] is None or s[2] == s[3]:
        return None
    mean, scale = s[0], s[1] or 1.0
    rows = rows.select(((F.col("x") - F.lit(mean)) / F.lit(scale)).alias("x"), F.col("label").cast("double").alias("label"))
    penalty = penalty / scale ** 2
    at = np.zeros(2)
    loss, gradient, hessian = _sums(rows, *map(float, at), penalty)
    for _ in range(steps):
        move = np.linalg.solve(hessian, gradient)
        if gradient @ move < tolerance ** 2:
            break
        share = 1.0
        while True:  # halve the step until the loss falls enough
            tried = at - share * move
            found = _sums(rows, *map(float, tried), penalty)
            if found[0] <= loss - 1e-4 * share * (gradient @ move) or share < 1e-8:
                break
            share /= 2
        if found[0] >= loss:
            break
        at, (loss, gradient, hessian) = tried, found
    a = at[0] / scale
    return float(a), float(at[1] - a * mean)
