"""The purchase model: gradient-boosted trees with logistic loss.

Settings follow the job's defaults: 800 rounds, learning rate 0.02, depth 4, 70% of
rows and 70% of columns sampled per tree, minimum child weight 9. Fits of different
folds and settings run side by side. Where there are fewer fits than cores, each
spreads its users over tasks that add up their sums after every level of a tree.
Up to ``max_rows`` labelled users are sent to the tasks as a whole; more stay where
they are. Scoring is distributed.

Features are every column of the feature table except USRID and FLAG: arrays
are flattened in order, scalars taken as they are.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.operators.boosting import Trees, binned, cut_points, grow
from clickscore.operators.shared_sums import sums_over, task_number
from clickscore.session import work_path

KEY = "USRID"
LABEL = "FLAG"
#: Users for whom a fit spread over tasks takes another one.
SPREAD_ROWS = 20_000


@dataclass(frozen=True)
class BoostingParams:
    rounds: int = 800
    learning_rate: float = 0.02
    max_depth: int = 4
    row_sample: float = 0.7
    col_sample: float = 0.7
    min_child_weight: float = 9.0
    max_bins: int = 64
    seed: int = 0
    max_rows: int = 250_000

    def as_dict(self) -> dict:
        return asdict(self)


def feature_columns(table: DataFrame, exclude: tuple[str, ...] = (KEY, LABEL)) -> list[str]:
    return [c for c in table.columns if c not in exclude]


def feature_array(table: DataFrame, columns: list[str] | None = None) -> Column:
    """All feature values of a row as one array<double>, in column order."""
    columns = columns if columns is not None else feature_columns(table)
    parts = []
    for c in columns:
        dtype = table.schema[c].dataType
        if isinstance(dtype, T.ArrayType):
            parts.append(F.col(c).cast("array<double>"))
        else:
            parts.append(F.array(F.col(c).cast("double")))
    return F.concat(*parts)


def feature_positions(table: DataFrame, columns: list[str]) -> np.ndarray:
    """Where the values of ``columns`` stand in the array of all features."""
    kept, at = [], 0
    for name in feature_columns(table):
        names = (table.schema[name].metadata or {}).get("names")
        width = len(names) if names else 1
        kept += range(at, at + width) if name in columns else []
        at += width
    return np.array(kept)


def model_frame(table: DataFrame) -> DataFrame:
    """USRID, FLAG and the array of all features."""
    return table.select(KEY, LABEL, feature_array(table).alias("features"))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix; NaN counts as the largest value."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.where(np.isnan(values), np.inf, values).reshape(len(column), -1)


@dataclass
class TrainingRows:
    """Labelled users for fitting, in key order; ``fold`` is -1 where no folds are set."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    keys: np.ndarray


def training_rows(frame: DataFrame, max_rows: int) -> TrainingRows:
    """The rows of ``frame`` (see ``model_frame``, with an optional fold), or a sample by key of about ``max_rows``."""
    share = min(1.0, max_rows / max(1, frame.count()))
    chosen = frame.where(F.pmod(F.xxhash64(KEY), F.lit(1 << 30)) < share * (1 << 30))
    fold = F.col("fold") if "fold" in frame.columns else F.lit(-1)
    rows = chosen.select(KEY, (F.col(LABEL) == 1).cast("double"), fold.cast("int"), "features").toArrow().combine_chunks()
    order = np.argsort(rows.column(0).to_numpy(), kind="stable")
    x = matrix(rows.column(3).combine_chunks()) if len(order) else np.zeros((0, 1))
    return TrainingRows(x[order], *(rows.column(i).to_numpy()[order] for i in (1, 2, 0)))


def fit_models(
    spark: SparkSession, rows: TrainingRows, fits: list[tuple[BoostingParams, int | None, np.ndarray | None]], beside: int = 1, rows_per_task: int = SPREAD_ROWS
) -> list[Trees]:
    """One model per (settings, fold to leave out, feature positions to use), the same however many tasks fit it.

    ``beside`` is the number of such calls that run side by side and share the cores.
    """
    shared, folder = spark.sparkContext.broadcast(rows), work_path(spark, "shared-sums")
    tasks = task_number(spark, len(rows.y), rows_per_task, beside * len(fits))

    def fitted(i: int, part: int = 0) -> bytes:
        """Fit ``i`` on every ``tasks``-th of its users, the others being with other tasks."""
        (params, fold, columns), data = fits[i], shared.value
        used = np.flatnonzero(data.fold != fold) if fold is not None else np.arange(len(data.y))
        cuts, own = cut_points(data.x[used], params.max_bins), used[part::tasks]
        return pickle.dumps(grow(binned(data.x[own], cuts), cuts, data.y[own], data.keys[own], params, columns, sums_over(tasks, folder)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"fit": [i], "model": [fitted(i)]})

    def spread(i: int) -> Trees:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            model = fitted(i, part)
            if part == 0:
                yield pa.RecordBatch.from_pydict({"model": [model]})

        [found] = spark.range(0, tasks, 1, tasks).mapInArrow(run, "model binary", barrier=True).collect()
        return pickle.loads(found["model"])

    if tasks > 1:
        with ThreadPoolExecutor(max_workers=len(fits)) as pool:
            return list(pool.map(spread, range(len(fits))))
    done = spark.range(0, len(fits), 1, len(fits)).mapInArrow(whole, "fit long, model binary").collect()
    return [pickle.loads(r["model"]) for r in sorted(done, key=lambda r: r["fit"])]


def shared_cuts(frame: DataFrame, bins: int) -> list[np.ndarray]:
    """Per feature, up to ``bins`` - 1 cut points from quantile sketches that Spark merges over all rows."""
    shares = [i / bins for i in range(1, bins)]
    value = F.when(F.isnan("value"), F.lit(float("inf"))).otherwise(F.col("value"))
    each = frame.select(F.posexplode("features").alias("at", "value")).groupBy("at")
    found = each.agg(F.percentile_approx(value, shares, 20_000).alias("cuts")).orderBy("at").collect()  # a row per feature
    return [np.unique(row["cuts"]) for row in found]


def fit_spread(frame: DataFrame, params: BoostingParams, rows_per_task: int = SPREAD_ROWS, beside: int = 1) -> Trees:
    """One model for all rows of ``frame``, however many, by tasks that run at the same time and share their sums.

    ``beside`` is the number of such fits that run side by side and share the cores. If a task is lost, Spark starts all of them again.
    """
    cuts, folder = shared_cuts(frame, params.max_bins), work_path(frame.sparkSession, "shared-sums")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(binned(matrix(b.column(2)), cuts), b.column(1).to_numpy(), b.column(0).to_numpy()) for b in batches if len(b)]
        parts = parts or [(np.zeros((0, len(cuts)), np.uint8), np.zeros(0), np.zeros(0, np.int64))]
        codes, y, keys = (np.concatenate(part) for part in zip(*parts, strict=True))
        trees = grow(codes, cuts, y, keys, params, total=sums_over(tasks, folder))
        if TaskContext.get().partitionId() == 0:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(trees)]})

    tasks = task_number(frame.sparkSession, frame.count(), rows_per_task, beside)
    rows = frame.select(KEY, (F.col(LABEL) == 1).cast("double"), "features").repartition(tasks)
    [fitted] = rows.mapInArrow(run, "model binary", barrier=tasks > 1).collect()
    return pickle.loads(fitted["model"])


def fit(frame: DataFrame, params: BoostingParams) -> Trees:
    """One model for all rows of ``frame``."""
    if frame.count() > params.max_rows:
        return fit_spread(frame, params)
    return fit_models(frame.sparkSession, training_rows(frame, params.max_rows), [(params, None, None)])[0]


def purchase_probability(model: Trees, frame: DataFrame, name: str = "score") -> DataFrame:
    """USRID, FLAG and the probability of FLAG 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(matrix(batch.column(2))) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], names=[KEY, LABEL, name])

    return frame.select(KEY, LABEL, "features").mapInArrow(score, f"{KEY} long, {LABEL} int, {name} double")


def explain(model: Trees, fitted_on: DataFrame, frame: DataFrame) -> DataFrame:
    """Each user's purchase probability split into what every feature adds to it, on the log-odds scale.

    ``base`` is the mean log-odds over the users of ``fitted_on``; base and
    contributions (one per feature, in column order) add up to the user's own log-odds.

    Returns USRID, score, base and contributions.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.value.shape, np.int64)
        for batch in batches:
            if len(batch):
                counts += model.leaf_counts(matrix(batch.column(0)))
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts.ravel()[place])], names=["leaf", "users"])

    # As many rows as the model has leaves.
    found = fitted_on.select("features").mapInArrow(count, "leaf long, users long").groupBy("leaf").agg(F.sum("users").alias("users")).collect()
    counts = np.zeros(model.value.size, np.int64)
    for row in found:
        counts[row["leaf"]] = row["users"]
    values = model.node_values(counts.reshape(model.value.shape))
    base = float(values[:, 0].sum())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1))
            parts = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], model.contributions(x, values).ravel())
            columns = [batch.column(0), pa.array(model.probability(x)), pa.array(np.full(len(x), base)), parts]
            yield pa.RecordBatch.from_arrays(columns, names=[KEY, "score", "base", "contributions"])

    return frame.select(KEY, "features").mapInArrow(split, f"{KEY} long, score double, base double, contributions array<double>")


def save(spark: SparkSession, model: Trees, path: str, overwrite: bool = False) -> None:
    """Save to ``path`` as a one-row table; an existing path is an error unless ``overwrite``."""
    row = (model.feature.tolist(), model.threshold.tolist(), model.value.tolist())
    table = spark.createDataFrame([row], "feature array<array<int>>, threshold array<array<double>>, value array<array<double>>")
    table.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def load(spark: SparkSession, path: str) -> Trees:
    """The model saved at ``path``."""
    row = spark.read.parquet(path).first()
    return Trees(np.array(row["feature"], np.int32), np.array(row["threshold"]), np.array(row["value"]))
