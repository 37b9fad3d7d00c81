"""One-class SVM (Schölkopf et al., 2001) with an RBF kernel, as a Spark job.

An exact kernel solve is at least quadratic in rows, so the kernel is
approximated with the Nyström method (Williams and Seeger, 2001):

1. ``gamma = 1 / (d * v)`` where ``v`` is the population variance of all
   feature values pooled together - one aggregate of per-feature moments;
   ``nu`` is the contamination clamped to [0.01, 0.49].
2. ``m`` landmark rows are chosen by hash (a bounded top-m), and every row
   is mapped to ``z(x) = K_mm^(-1/2) k_m(x)``, with tiny eigenvalues dropped.
3. The primal problem ``min 0.5 |w|^2 - rho + mean(max(0, rho - w.z)) / nu``
   is solved over all rows with a smoothed hinge by Newton's method: a
   distributed pass adds up value, gradient and second derivatives, and the
   driver solves for the ``m + 1`` parameters.  It starts from the solution
   for a bounded sample, so that a few passes over all rows are enough.
4. ``rho`` is finally set to the ``nu`` quantile of ``w.z`` over the fit
   rows, so about ``nu`` of them fall outside the boundary.

The score is ``rho - w.z(x)``: positive outside the boundary, higher meaning
more anomalous (the negated decision value).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windsight.session import ship_package
from windsight.operators.sampling import draw_key

DEFAULT_LANDMARKS = 256
DEFAULT_CONTAMINATION = 0.05
NU_MIN, NU_MAX = 0.01, 0.49
#: The hinge is smoothed over this width at first, then over the spread of the
#: fitted decision values, which tells how finely they must be told apart.
SMOOTHING = 0.05
SPREAD_SHARE = 0.25
#: Rows whose solution the passes over all rows start from.
START_ROWS = 16_384
#: Rows whose kernel values are held at once; they fit a processor's cache.
ROWS_AT_ONCE = 512


def clamp_nu(contamination: float) -> float:
    return float(min(NU_MAX, max(NU_MIN, contamination)))


def kernel_parameters(rows: DataFrame, features: list[str],
                      contamination: float = DEFAULT_CONTAMINATION) -> DataFrame:
    """One row: rows, features, pooled_variance, gamma, nu.

    The pooled variance is assembled from per-feature counts, means and
    population variances (numerically stable moments), so it is one pass.
    """
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    moments = rows.agg(*aggs)
    means = [F.col(f"m{i}") for i in range(d)]
    grand = sum(means[1:], means[0]) / F.lit(float(d))
    within = sum([F.col(f"v{i}") for i in range(1, d)], F.col("v0"))
    between = sum([(means[i] - grand) * (means[i] - grand) for i in range(1, d)],
                  (means[0] - grand) * (means[0] - grand))
    pooled = (within + between) / F.lit(float(d))
    nu = clamp_nu(contamination)
    return moments.select(F.col("n").cast("long").alias("rows"), F.lit(d).alias("features"),
                          pooled.alias("pooled_variance"),
                          (F.lit(1.0) / (F.lit(float(d)) * pooled)).alias("gamma"),
                          F.lit(nu).alias("nu"))


@dataclass
class OneClassSVMModel:
    landmarks: np.ndarray
    projection: np.ndarray
    gamma: float
    weights: np.ndarray
    rho: float
    nu: float
    features: list

    def embed(self, x: np.ndarray) -> np.ndarray:
        return nystrom_features(x, self.landmarks, self.projection, self.gamma)

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.rho - self.embed(x) @ self.weights


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """The kernel of each row of ``a`` with each row of ``b``, worked out in one table."""
    out = a @ (2.0 * gamma * b.T)
    out -= gamma * (a * a).sum(axis=1)[:, None]
    out -= gamma * (b * b).sum(axis=1)[None, :]
    return np.exp(np.minimum(out, 0.0, out=out), out=out)


def nystrom_features(x, landmarks, projection, gamma):
    parts = [rbf(x[i:i + ROWS_AT_ONCE], landmarks, gamma) @ projection for i in range(0, len(x), ROWS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros((0, projection.shape[1]))


def nystrom_projection(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    k = rbf(landmarks, landmarks, gamma)
    vals, vecs = np.linalg.eigh(k)
    keep = vals > max(vals.max(), 1e-300) * 1e-8
    return vecs[:, keep] / np.sqrt(vals[keep])


def _smoothed_hinge(margin: np.ndarray, h: float):
    """Huberised max(0, margin): value and derivative."""
    val = np.where(margin > h, margin, np.where(margin > -h, (margin + h) ** 2 / (4 * h), 0.0))
    grad = np.where(margin > h, 1.0, np.where(margin > -h, (margin + h) / (2 * h), 0.0))
    return val, grad


def hinge_sums(z: np.ndarray, theta: np.ndarray, width: float) -> np.ndarray:
    """Second derivatives of the rows' summed hinge by ``theta`` (weights, then rho), with the
    gradient as last column and the sum itself in the corner."""
    points = np.column_stack([z, np.full(len(z), -1.0)])
    margin = -points @ theta
    value, slope = _smoothed_hinge(margin, width)
    bent = points[np.abs(margin) < width]
    sums = np.zeros((len(theta) + 1, len(theta) + 1))
    sums[:-1, :-1], sums[:-1, -1], sums[-1, -1] = bent.T @ bent / (2 * width), -slope @ points, value.sum()
    return sums


def _newton(sums, theta: np.ndarray, scale: float, iterations: int, tol: float = 1e-7) -> np.ndarray:
    """Minimise ``0.5 |w|^2 - rho + scale * hinge`` by Newton steps, halved until the value falls enough."""
    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        part, only_weights = scale * sums(x), np.append(np.ones(len(x) - 1), 0.0)
        # The small last term keeps rho's step finite where no row is near the boundary.
        return (0.5 * x[:-1] @ x[:-1] - x[-1] + part[-1, -1], only_weights * x - (1 - only_weights) + part[:-1, -1],
                part[:-1, :-1] + np.diag(np.maximum(only_weights, 1e-6)))

    f, g, h = evaluate(theta)
    for _ in range(iterations):
        direction, step = -np.linalg.solve(h, g), 1.0
        if -direction @ g <= tol * max(1.0, abs(f)):
            break
        while True:
            found = evaluate(theta + step * direction)
            if found[0] <= f + 1e-4 * step * (direction @ g) or step < 1e-10:
                break
            step *= 0.5
        theta, (f, g, h) = theta + step * direction, found
    return theta


def fit_one_class_svm(rows: DataFrame, features: list[str],
                      contamination: float = DEFAULT_CONTAMINATION,
                      landmarks: int = DEFAULT_LANDMARKS, seed: int = 42,
                      iterations: int = 60) -> OneClassSVMModel:
    """Fit on ``rows`` (reading_id plus finite ``features``)."""
    spark = rows.sparkSession
    ship_package(spark)
    base = rows.select("reading_id", *[F.col(c).cast("double").alias(c) for c in features]) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    params = kernel_parameters(base, features, contamination).first()
    n, gamma, nu = params["rows"], float(params["gamma"]), float(params["nu"])
    if n == 0:
        raise ValueError("no rows to fit the one-class SVM on")
    start = (base.orderBy(draw_key(F.col("reading_id"), seed, "landmark"), "reading_id")
             .limit(max(landmarks, START_ROWS)).select(*features).toPandas().to_numpy(dtype="float64"))
    marks = start[:landmarks]
    projection = nystrom_projection(marks, gamma)
    start = nystrom_features(start, marks, projection, gamma)
    r = projection.shape[1]
    shared = spark.sparkContext.broadcast((marks, projection, gamma))

    def all_sums(theta: np.ndarray, width: float) -> np.ndarray:
        def run(batches):
            mk, proj, gm = shared.value
            total = np.zeros((r + 2, r + 2))
            for pdf in batches:
                total += hinge_sums(nystrom_features(pdf[features].to_numpy(dtype="float64"), mk, proj, gm), theta, width)
            yield pd.DataFrame({"place": np.arange(r + 2), "part": [line.tobytes() for line in total]})

        def add(pdf):
            return pd.DataFrame({"place": pdf["place"][:1], "part": [sum(map(np.frombuffer, pdf["part"])).tobytes()]})

        # Executors add up each line, so the driver gets one table however many partitions there are.
        lines = dict(base.mapInPandas(run, "place int, part binary").groupBy("place").applyInPandas(add, "place int, part binary").collect())
        return np.array([np.frombuffer(lines[i]) for i in range(r + 2)])

    def decisions(w: np.ndarray) -> DataFrame:
        def project(batches):
            mk, proj, gm = shared.value
            for pdf in batches:
                z = nystrom_features(pdf[features].to_numpy(dtype="float64"), mk, proj, gm)
                yield pd.DataFrame({"_s": z @ w if len(pdf) else np.zeros(0)})

        return base.mapInPandas(project, "_s double")

    theta, width = np.concatenate([np.full(r, 1.0 / np.sqrt(r)), [0.0]]), SMOOTHING
    for _ in range(2):
        theta = _newton(lambda x, width=width: hinge_sums(start, x, width), theta, 1 / (nu * len(start)), iterations)
        theta = _newton(lambda x, width=width: all_sums(x, width), theta, 1 / (nu * n), iterations)
        spread = decisions(theta[:-1]).agg(F.stddev_pop("_s")).first()[0]
        width = min(width, SPREAD_SHARE * spread) or width
    w = theta[:-1]
    s = decisions(w)
    rho = float(s.agg(F.percentile_approx("_s", nu, 100000)).first()[0])
    base.unpersist()
    return OneClassSVMModel(landmarks=marks, projection=projection, gamma=gamma, weights=w,
                            rho=rho, nu=nu, features=list(features))


def score_one_class_svm(model: OneClassSVMModel, rows: DataFrame,
                        out: str = "ocsvm_score") -> DataFrame:
    """``rows`` with ``out`` = rho - w.z(x): positive outside the boundary."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(
        (model.landmarks, model.projection, model.gamma, model.weights, model.rho))
    features = model.features
    schema = T.StructType(list(rows.schema.fields) + [T.StructField(out, T.DoubleType())])

    def run(batches):
        mk, proj, gm, w, rho = shared.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            pdf[out] = rho - nystrom_features(x, mk, proj, gm) @ w if len(pdf) else np.zeros(0)
            yield pdf

    return rows.mapInPandas(run, schema)
