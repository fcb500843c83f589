"""Principal components of the token count matrix.

The matrix has one row per spine user and one column per vocabulary entry;
users without valid events hold -1 in every column. Columns are centred by
their spine mean and not scaled. Components are the unit eigenvectors of the
column covariance (divisor users - 1) with the largest eigenvalues, each
signed so that its largest-magnitude entry is positive.

Scale: most spine users can be inactive, and their rows are dense (-1
everywhere). They are never materialised. The covariance of the active rows
comes from the tokens that occur together, summed per pair in each task; the c identical
inactive rows v = -1 are then added in closed form:

    M2 = (a - 1) C_a + (a c / m) (mu_a - v)(mu_a - v)^T,   cov = M2 / (m - 1)

with a active rows, m = a + c. Only the d x d covariance (d <= the vocabulary
bound) reaches the driver. Projections run in Arrow batches with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "USRID"
COMPONENTS = 60
INACTIVE_VALUE = -1.0
#: Users whose counts are multiplied at a time, with a column for every token that one of them has.
DENSE_ROWS = 1024


@dataclass
class PcaFit:
    """Fitted centring and components over ``names`` (the vocabulary, in position order)."""

    names: list[str]
    mean: np.ndarray  # (d,)
    components: np.ndarray  # (k, d), rows are unit eigenvectors
    eigenvalues: np.ndarray  # (k,)
    total_variance: float
    users: int

    @property
    def k(self) -> int:
        return self.components.shape[0]


def orient(components: np.ndarray) -> np.ndarray:
    """Sign each row so that its largest-magnitude entry is positive."""
    out = components.copy()
    for i, row in enumerate(out):
        j = int(np.argmax(np.abs(row)))
        if row[j] < 0:
            out[i] = -row
    return out


def covariance_with_inactive(
    a: int, mean_a: np.ndarray, cov_a: np.ndarray, c: int, inactive_value: float = INACTIVE_VALUE
) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of a active rows plus c identical rows of ``inactive_value``."""
    d = mean_a.shape[0]
    m = a + c
    v = np.full(d, inactive_value)
    if a == 0:
        return v, np.zeros((d, d))
    mean = (a * mean_a + c * v) / m
    diff = mean_a - v
    m2 = (a - 1) * cov_a + (a * c / m) * np.outer(diff, diff)
    return mean, m2 / (m - 1) if m > 1 else np.zeros((d, d))


def gram_and_sum(sparse: DataFrame, d: int) -> tuple[np.ndarray, np.ndarray, int]:
    """X^T X, column sums and row count of the sparse rows (USRID, idx, val) of a d-column matrix.

    Each task adds the products of its own rows to one matrix, whose size is bounded
    by the vocabulary and not by the number of rows, and passes on the cells that are
    not zero; Spark sums them by cell. A further column of ones gives the sums and
    the row count in the same pass. Counts are whole numbers, so the sums are exact
    in any order.
    """
    width = d + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), DENSE_ROWS):
                part = batch.slice(start, DENSE_ROWS)
                columns, values = (part.column(i).flatten().to_numpy() for i in (0, 1))
                used, place = np.unique(columns, return_inverse=True)
                x = np.zeros((len(part), len(used) + 1))
                x[np.repeat(np.arange(len(part)), part.column(0).value_lengths().to_numpy()), place] = values
                x[:, -1] = 1.0
                at = np.append(used, d)
                total[at[:, None], at] += x.T @ x
        for i, line in enumerate(total):
            if len(j := np.flatnonzero(line[i:]) + i):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(j), i)), pa.array(j), pa.array(line[j])], names=["i", "j", "total"])

    # A matrix for every core and not for every partition, whose number grows with the rows.
    rows = sparse.select("idx", "val").coalesce(sparse.sparkSession.sparkContext.defaultParallelism)
    cells = rows.mapInArrow(multiply, "i long, j long, total double").groupBy("i", "j")
    found = cells.agg(F.sum("total").alias("total")).toArrow()  # at most a row per pair of columns
    i, j, total = (found[name].to_numpy() for name in ("i", "j", "total"))
    gram = np.zeros((width, width))
    gram[i, j] = gram[j, i] = total
    return gram[:d, :d], gram[d, :d], int(gram[d, d])


def fit_pca(
    sparse: DataFrame, inactive_users: int, names: list[str], k: int = COMPONENTS
) -> PcaFit:
    """Fit centring and ``k`` components of the count matrix.

    ``sparse`` holds one row per active user (USRID, idx, val); users whose
    rows have no tokens have empty arrays. ``inactive_users`` rows of -1 are
    added in closed form.
    """
    d = len(names)
    gram, sums, a = gram_and_sum(sparse, d)
    c = int(inactive_users)
    if k > min(a + c, d):
        raise ValueError(f"{k} components need at least {k} users and {k} vocabulary columns (have {a + c}, {d})")
    if a >= 1:
        mean_a = sums / a
        cov_a = (gram - a * np.outer(mean_a, mean_a)) / (a - 1) if a >= 2 else np.zeros((d, d))
    else:
        mean_a, cov_a = np.zeros(d), np.zeros((d, d))
    mean, cov = covariance_with_inactive(a, mean_a, cov_a, c)
    cov = (cov + cov.T) / 2.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    return PcaFit(
        names=list(names),
        mean=mean,
        components=orient(vectors[:, order].T),
        eigenvalues=np.maximum(values[order], 0.0),
        total_variance=float(np.trace(cov)),
        users=a + c,
    )


def project(fit: PcaFit, sparse: DataFrame, spine_active: DataFrame) -> DataFrame:
    """USRID and ``pca`` (k doubles) for every row of ``spine_active`` (USRID, _active).

    ``sparse`` holds active users' counts as (USRID, idx, val), idx being
    vocabulary positions. Inactive users get the projection of the -1 row.
    """
    return project_users(fit, spine_active.join(sparse, KEY, "left"))


def project_users(fit: PcaFit, users: DataFrame) -> DataFrame:
    """``project`` for ``users`` that have their counts with them (USRID, _active, idx, val)."""
    mean_proj = fit.components @ fit.mean
    inactive = (fit.components @ np.full(len(fit.names), INACTIVE_VALUE)) - mean_proj
    loadings = fit.components.T.copy()  # (d, k)
    k = fit.k
    key = KEY

    def score(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            out = np.empty((len(pdf), k))
            for i, (idx, val) in enumerate(zip(pdf["idx"], pdf["val"])):
                if idx is None or len(idx) == 0:
                    out[i] = -mean_proj
                else:
                    out[i] = np.asarray(val, dtype=float) @ loadings[np.asarray(idx, dtype=int)] - mean_proj
            yield pd.DataFrame({key: pdf[key].values, "pca": list(out)})

    schema = T.StructType([T.StructField(KEY, T.LongType()), T.StructField("pca", T.ArrayType(T.DoubleType()))])
    active = users.where(F.col("_active")).select(KEY, "idx", "val").mapInPandas(score, schema)
    idle = users.where(~F.col("_active")).select(
        KEY, F.array(*[F.lit(float(x)) for x in inactive]).alias("pca")
    )
    return active.unionByName(idle)


def long_values(pca: DataFrame, column: str = "pca") -> DataFrame:
    """USRID, component, value from an array column."""
    return pca.select(KEY, F.posexplode(column).alias("component", "value")).select(
        KEY, F.col("component").cast("int"), "value"
    )


def variance_table(spark, fit: PcaFit) -> DataFrame:
    """component, variance, ratio, cumulative for the fitted components."""
    total = fit.total_variance
    ratio = fit.eigenvalues / total if total > 0 else np.zeros_like(fit.eigenvalues)
    cumulative = np.cumsum(ratio)
    rows = [(i, float(fit.eigenvalues[i]), float(ratio[i]), float(min(cumulative[i], 1.0))) for i in range(fit.k)]
    return spark.createDataFrame(rows, "component int, variance double, ratio double, cumulative double")


def loadings_table(spark, fit: PcaFit) -> DataFrame:
    """component, name, mean, loading for every component and vocabulary column."""
    rows = [
        (k, name, float(fit.mean[j]), float(fit.components[k, j]))
        for k in range(fit.k)
        for j, name in enumerate(fit.names)
    ]
    return spark.createDataFrame(rows, "component int, name string, mean double, loading double")


def _sum_partials(sparse: DataFrame, partial_fn, rows: int) -> np.ndarray:
    """Sum over all rows of ``partial_fn(idx_list, val_list) -> (rows, width) array``.

    Each task sums its own rows and emits the result row by row; rows are then
    summed by index across tasks.
    """

    def partial(batches):
        import numpy as np
        import pandas as pd

        total = None
        for pdf in batches:
            if len(pdf):
                part = partial_fn(list(pdf["idx"]), list(pdf["val"]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"row": np.arange(total.shape[0], dtype=np.int32), "values": list(total)})

    schema = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("values", T.ArrayType(T.DoubleType()))])
    summed = (
        sparse.select("idx", "val")
        .mapInPandas(partial, schema)
        .groupBy("row")
        .agg(Summarizer.sum(array_to_vector(F.col("values"))).alias("total"))
        .collect()
    )
    if not summed:
        return None
    by_row = {r["row"]: np.asarray(r["total"].toArray()) for r in summed}
    return np.vstack([by_row[i] for i in range(rows)])


def randomized_pca(
    sparse: DataFrame,
    inactive_users: int,
    names: list[str],
    k: int = COMPONENTS,
    oversample: int = 10,
    power_iterations: int = 3,
    seed: int = 0,
) -> PcaFit:
    """Approximate components by a randomized range finder with power iterations.

    Each pass over the sparse rows computes, per task, sum(y y^T) and
    sum(x y^T) for y = centred row times the current basis, so no d x d matrix
    is ever formed; inactive rows are again added in closed form. The result
    repeats exactly for a fixed seed.
    """
    d = len(names)
    width = min(k + oversample, d)
    rng = np.random.default_rng(seed)
    basis = rng.standard_normal((d, width))
    inactive = np.full(d, INACTIVE_VALUE)
    c = int(inactive_users)

    def column_sums(idx_list, val_list):
        s = np.zeros((2, d))
        for idx, val in zip(idx_list, val_list):
            if idx is not None and len(idx):
                np.add.at(s[0], np.asarray(idx, dtype=int), np.asarray(val, dtype=float))
            s[1, 0] += 1
        return s

    sums = _sum_partials(sparse, column_sums, 2)
    a = 0 if sums is None else int(round(sums[1, 0]))
    m = a + c
    if k > min(m, d):
        raise ValueError(f"{k} components need at least {k} users and {k} vocabulary columns (have {m}, {d})")
    mean = ((sums[0] if sums is not None else np.zeros(d)) + c * inactive) / m
    q_basis = None
    for _ in range(power_iterations + 1):
        shift = mean @ basis
        current = basis

        def moments(idx_list, val_list, current=current, shift=shift):
            n = len(idx_list)
            x = np.zeros((n, d))
            for i, (idx, val) in enumerate(zip(idx_list, val_list)):
                if idx is not None and len(idx):
                    x[i, np.asarray(idx, dtype=int)] = np.asarray(val, dtype=float)
            y = x @ current - shift
            return np.vstack([y.T @ y, (x.T @ y), y.sum(axis=0)[None, :]])

        part = _sum_partials(sparse, moments, width + d + 1)
        y0 = inactive @ current - shift
        gram = (part[:width] if part is not None else 0) + c * np.outer(y0, y0)
        cross = (part[width : width + d] if part is not None else 0) + c * np.outer(inactive, y0)
        ysum = (part[-1] if part is not None else 0) + c * y0
        # Q = Y T with T from a twice-applied Cholesky QR of Y (done on l x l matrices).
        r1 = np.linalg.cholesky(gram + 1e-12 * np.trace(gram) * np.eye(width)).T
        t = np.linalg.inv(r1)
        r2 = np.linalg.cholesky(t.T @ gram @ t).T
        t = t @ np.linalg.inv(r2)
        # Z = A_c^T Q = sum (x - mean) q^T
        z = cross @ t - np.outer(mean, ysum @ t)
        q_basis = z
        basis, _ = np.linalg.qr(z)
    # B = Q^T A_c = Z^T; its right singular vectors approximate the components.
    _, s, vt = np.linalg.svd(q_basis.T, full_matrices=False)
    total = None
    comps = orient(vt[:k])
    eig = (s[:k] ** 2) / (m - 1)
    return PcaFit(
        names=list(names), mean=mean, components=comps, eigenvalues=eig, total_variance=float(total or eig.sum()), users=m
    )
