"""ROC curves, exact and binned AUC, stratified folds.

Exact AUC needs, for every distinct score, the number of negatives scoring
lower: a running total in score order. One global window would put every
distinct score in one task, so scores are first sorted into ranges, one per
shuffle partition; totals per range give each range's offset, and the running
total is a window per (group, range) plus that offset. The same idea ranks
users for calibration bins and, inside each class, for stratified folds, where
the shuffled order comes from a seeded 64-bit hash whose top bits are the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.session import materialize

BINNED_AUC_BINS = 1000
FOLD_HASH_BITS = 10


def _group(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_g", F.lit(0)), ["_g"]


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``_b``: the number of its range among consecutive ranges of similar size in ``order``.

    The rows are stored, since ranges drawn anew could differ between two uses.
    """
    return materialize(df.repartitionByRange(*order).withColumn("_b", F.spark_partition_id()))


def placed(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``_place``, each row's place (from 0) in ``order``, and ``_all``, the number of rows; no task sorts them all."""
    ranged = in_ranges(df, *order)
    sizes = ranged.groupBy("_b").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    place = F.col("_off") + F.row_number().over(Window.partitionBy("_b").orderBy(*order)) - 1
    return ranged.join(F.broadcast(offsets), "_b").withColumn("_place", place).drop("_b", "_off")


def class_counts(scored: DataFrame, score: str, label: str, group_cols: list[str], positive: int = 1) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    is_pos = (F.col(label) == positive).cast("long")
    return scored.groupBy(*group_cols, score).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")
    )


def descending_totals(
    per_score: DataFrame, group_cols: list[str], score: str, values: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Running totals of ``values`` over scores >= each score, within each group.

    ``per_score`` has one row per (group, distinct score). Returns the rows with
    ``cum_<v>`` columns, and the per-group totals (group, ``tot_<v>``).
    """
    b = in_ranges(per_score, *group_cols, score)
    per_bucket = b.groupBy(*group_cols, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*group_cols).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = per_bucket.select(
        *group_cols,
        "_b",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
        *[F.sum(f"_t_{v}").over(whole).alias(f"tot_{v}") for v in values],
    )
    totals = per_bucket.groupBy(*group_cols).agg(*[F.sum(f"_t_{v}").alias(f"tot_{v}") for v in values])
    # At most a row per group and range, each with its offset and the group totals.
    b = b.join(F.broadcast(offsets), [*group_cols, "_b"])
    running = Window.partitionBy(*group_cols, "_b").orderBy(F.desc(score)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keep = [c for c in b.columns if not c.startswith("_o_") and c != "_b" and not c.startswith("tot_")]
    out = b.select(
        *keep,
        *[F.col(f"tot_{v}") for v in values],
        *[(F.col(f"_o_{v}") + F.sum(v).over(running)).alias(f"cum_{v}") for v in values],
    )
    return out, totals


def _rate(count: str, total: str):
    return F.when(F.col(total) > 0, F.col(count) / F.col(total))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "FLAG", positive: int = 1) -> DataFrame:
    """threshold, fpr, tpr at every distinct score, plus the starting point (null, 0, 0)."""
    s, g = _group(scored.where(F.col(score).isNotNull()), [])
    per = class_counts(s, score, label, g, positive)
    cum, totals = descending_totals(per, g, score, ["pos", "neg"])
    points = cum.select(
        F.col(score).cast("double").alias("threshold"),
        _rate("cum_neg", "tot_neg").alias("fpr"),
        _rate("cum_pos", "tot_pos").alias("tpr"),
    )
    start = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("tot_neg") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("tot_pos") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(points)


def grouped_auc(
    scored: DataFrame, score: str, label: str, group_cols: list[str] | None = None, positive: int = 1
) -> DataFrame:
    """positives, negatives and exact auc per group (ties count one half; null without both classes)."""
    s, g = _group(scored.where(F.col(score).isNotNull()), list(group_cols or []))
    per = class_counts(s, score, label, g, positive)
    cum, totals = descending_totals(per, g, score, ["neg"])
    # Negatives strictly below this score = all negatives - those scoring >= it.
    contrib = F.col("pos") * (F.col("tot_neg") - F.col("cum_neg") + F.col("neg") / 2.0)
    area = cum.groupBy(*g).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(contrib).alias("_area")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    out = area.select(*g, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))
    return out if group_cols else out.drop("_g")


def roc_auc(scored: DataFrame, score: str = "score", label: str = "FLAG", positive: int = 1) -> DataFrame:
    """One row: positives, negatives, auc; without labelled rows the counts are 0 and the auc is null."""
    found = grouped_auc(scored, score, label, None, positive)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("positives", "negatives")]
    return found.agg(*counts, F.max("auc").alias("auc"))


def binned_auc(
    scored: DataFrame, score: str = "score", label: str = "FLAG", bins: int = BINNED_AUC_BINS, positive: int = 1
) -> DataFrame:
    """Approximate AUC from at most ``bins`` quantile bins; class counts stay exact.

    Pairs in the same bin count one half, so the error is at most the share of
    (positive, negative) pairs sharing a bin.
    """
    s = scored.where(F.col(score).isNotNull())
    fractions = [i / bins for i in range(1, bins)]
    # At most ``bins`` bounds, computed by one aggregate and applied as a literal array.
    found = sorted(set(s.agg(F.percentile_approx(score, fractions, 100_000)).first()[0] or []))
    bounds = F.array(*[F.lit(float(x)) for x in found]) if found else F.array().cast("array<double>")
    binned = s.withColumn("_bin", F.size(F.filter(bounds, lambda x: x < F.col(score))))
    is_pos = (F.col(label) == positive).cast("long")
    per_bin = binned.groupBy("_bin").agg(F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg"))
    # At most ``bins`` rows: one ordered pass is enough.
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    area = per_bin.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_below") + F.col("neg") / 2.0)).alias("_area"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return area.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        auc.alias("auc"),
    )


def calibration(scored: DataFrame, bins: int = 10, score: str = "score", label: str = "FLAG", key: str = "USRID") -> DataFrame:
    """Predicted against observed rate in ``bins`` bins of consecutive users by score (ties by key).

    Bin sizes differ by at most one, larger bins first; bins without users are absent.
    Returns bin (from 1), users, buyers, min_score, max_score, mean_score, observed_rate.
    """
    ranked = placed(scored.select(key, label, score), score, key)
    small, larger = F.floor(F.col("_all") / bins), F.col("_all") % bins
    in_larger = larger * (small + 1)
    after = larger + F.floor((F.col("_place") - in_larger) / small)
    number = F.when(F.col("_place") < in_larger, F.floor(F.col("_place") / (small + 1))).otherwise(after) + 1
    buyers = F.sum((F.col(label) == 1).cast("long"))
    return ranked.groupBy(number.cast("int").alias("bin")).agg(
        F.count("*").alias("users"),
        buyers.alias("buyers"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.avg(score).alias("mean_score"),
        (buyers / F.count("*")).alias("observed_rate"),
    )


def drift(values: DataFrame, kinds: list[tuple[str, str]]) -> DataFrame:
    """How far each feature's values differ between two groups of rows.

    ``values`` holds a row's ``features`` array and ``first`` (true for the first
    group); ``kinds`` names the features. A continuous feature's drift is the largest
    gap between the groups' cumulative shares, a discrete one's half the sum of
    the gaps between their shares of each code; NaN counts as the largest value.

    Returns feature, kind, first_mean, second_mean and drift, null where a group is empty.
    """
    each = values.select("first", F.posexplode("features").alias("at", "value"))
    one, two = F.col("first").cast("long"), (~F.col("first")).cast("long")
    counts = each.groupBy("at", "value").agg(F.sum(one).alias("one"), F.sum(two).alias("two"))
    totals, _ = descending_totals(counts, ["at"], "value", ["one", "two"])

    def share(name: str) -> Column:
        return F.col(name) / F.nullif(F.col(f"tot_{name.removeprefix('cum_')}"), F.lit(0))

    def mean(name: str) -> Column:
        return F.sum(F.when(F.col(name) > 0, F.col("value") * F.col(name))) / F.nullif(F.max(f"tot_{name}"), F.lit(0))

    found = totals.groupBy("at").agg(
        mean("one").alias("first_mean"),
        mean("two").alias("second_mean"),
        F.max(F.abs(share("cum_one") - share("cum_two"))).alias("continuous"),
        (F.sum(F.abs(share("one") - share("two"))) / 2).alias("discrete"),
    )
    named = values.sparkSession.createDataFrame([(i, *pair) for i, pair in enumerate(kinds)], "at int, feature string, kind string")
    drifted = F.when(F.col("kind") == "discrete", F.col("discrete")).otherwise(F.col("continuous"))
    return named.join(found, "at", "left").select("feature", "kind", "first_mean", "second_mean", drifted.alias("drift"))


def stratified_folds(
    labelled: DataFrame, folds: int = 5, seed: int = 3, key: str = "USRID", label: str = "FLAG"
) -> DataFrame:
    """key, label and fold (0..folds-1); within each class fold sizes differ by at most one.

    Users are ranked inside their class by a seeded hash of the key, which is
    shuffled, reproducible and independent of partitioning; fold = rank mod folds.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    df = labelled.select(key, label, h.alias("_h")).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - FOLD_HASH_BITS)
    )
    sizes = df.groupBy(label, "_b").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # At most 2 x 2^FOLD_HASH_BITS rows.
    ranked = df.join(F.broadcast(offsets), [label, "_b"])
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    rank = F.col("_off") + F.row_number().over(w) - 1
    return ranked.select(key, label, F.pmod(rank, F.lit(folds)).cast("int").alias("fold"))


def mean_of_groups(per_group: DataFrame, value: str = "auc", name: str = "mean_auc") -> DataFrame:
    """Attach the plain mean of non-null ``value`` over all (few) groups to every row."""
    # ``per_group`` has one row per group (folds, settings): one small window.
    return per_group.withColumn(name, F.avg(value).over(Window.partitionBy()))
