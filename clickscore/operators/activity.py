"""Per-user activity: distinct labels, gaps between events, first touch, clicks.

Inputs are valid log rows (USRID, EVT_LBL, OCC_TIM timestamp, TCH_TYP, seq)
and the spine (USRID, FLAG). Every spine user gets one row; log users outside
the spine are ignored; users without rows get zeros.

* ``EVT_LBL_set_len``: distinct non-null labels, compared exactly.
* ``next_time_*``: mean, sample deviation, min and max of the seconds from
  each event to the user's next one in time order (ties by arrival). All 0
  below two events; deviation 0 with exactly two.
* ``TCH_TYP``: touch type of the user's first row by arrival, not by time;
  0 without rows or when that row's type is null.
* ``user_click_times``: valid rows, repeats and null labels included.

Each block aggregates the whole log per user first and joins the small
per-user result to the spine, so the log itself is never shuffled for a join.
For gaps, rows are first counted per user and second, which Spark combines
before the shuffle; the seconds of one day are then put in order. A day has at
most 86,400 of them, so no user, however active, weighs on one task. Days are
joined up through their first and last second. Sums of gaps are whole numbers,
so the results do not depend on partitioning. ``event_gaps`` returns every row, so it
puts the rows of a day in order themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "USRID"
ACTIVITY_COLUMNS = (
    "EVT_LBL_set_len",
    "next_time_mean",
    "next_time_std",
    "next_time_min",
    "next_time_max",
    "TCH_TYP",
    "user_click_times",
)
#: Seconds whose events are put in order together.
DAY = 86_400
GAP_COLUMNS = ("next_time_mean", "next_time_std", "next_time_min", "next_time_max")


def _seconds(events: DataFrame) -> DataFrame:
    return events.withColumn("_t", F.unix_seconds(F.col("OCC_TIM")))


def per_second(events: DataFrame) -> DataFrame:
    """One row per user and second with events: their number, first and last arrival and first touch type.

    Such rows of separate parts of a log can be kept and merged (``merge_seconds``).
    """
    return _seconds(events).groupBy(KEY, "_t").agg(
        F.count("*").alias("_rows"),
        F.min("seq").alias("_touch_seq"),
        F.min_by("TCH_TYP", "seq").alias("_touch"),
        F.max("seq").alias("_last_seq"),
    )


def merge_seconds(parts: DataFrame) -> DataFrame:
    """``per_second`` of a whole log from the rows of its parts."""
    return parts.groupBy(KEY, "_t").agg(
        F.sum("_rows").alias("_rows"),
        F.min("_touch_seq").alias("_touch_seq"),
        F.min_by("_touch", "_touch_seq").alias("_touch"),
        F.max("_last_seq").alias("_last_seq"),
    )


def _with_next(seconds: DataFrame, span: int) -> DataFrame:
    """``seconds`` with their ``_day`` and ``_next``: the user's next second with events in the same span."""
    seconds = seconds.withColumn("_day", F.floor(F.col("_t") / span))
    return seconds.withColumn("_next", F.lead("_t").over(Window.partitionBy(KEY, "_day").orderBy("_t")))


def event_gaps(events: DataFrame, span: int = DAY) -> DataFrame:
    """Every valid event with ``next_gap``: seconds to the user's next event in time order.

    Null for the user's last event, 0 for equal times: of the events in one
    second, only the last to arrive has a gap to the next second.
    """
    rows = _seconds(events).withColumn("_day", F.floor(F.col("_t") / span))
    starts = rows.groupBy(KEY, "_day").agg(F.min("_t").alias("_start"))
    following = starts.select(KEY, "_day", F.lead("_start").over(Window.partitionBy(KEY).orderBy("_day")).alias("_start"))
    # Rows stay where their day is put in order, so the log is shuffled once.
    in_day = Window.partitionBy(KEY, "_day").orderBy("_t", "seq")
    out = rows.withColumn("_next", F.lead("_t").over(in_day)).join(following, [KEY, "_day"], "left")
    gap = (F.coalesce("_next", "_start") - F.col("_t")).cast("long")
    return out.select(KEY, "EVT_LBL", "OCC_TIM", "TCH_TYP", gap.alias("next_gap"))


def _per_day(seconds: DataFrame, span: int) -> DataFrame:
    """One row per user and day with events; ``_across`` is the gap from the user's day before."""
    gap = F.col("_next") - F.col("_t")
    repeated = F.when(F.col("_rows") > 1, F.lit(0).cast("long"))
    days = _with_next(seconds, span).groupBy(KEY, "_day").agg(
        F.sum("_rows").alias("_rows"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.sum(gap * gap).alias("_squares"),
        F.min(F.least(gap, repeated)).alias("_min"),
        F.max(F.greatest(gap, repeated)).alias("_max"),
        F.min("_touch_seq").alias("_touch_seq"),
        F.min_by("_touch", "_touch_seq").alias("_touch"),
    )
    before = F.lag("_last").over(Window.partitionBy(KEY).orderBy("_day"))
    return days.withColumn("_across", F.col("_first") - before)


def _day_totals(over: Callable[[Column], Column] = lambda total: total) -> list[Column]:
    """Totals of a user's days, as aggregates or, with ``over``, up to each day."""
    exact = "decimal(20,0)"
    none = F.lit(0).cast(exact)
    across = F.col("_across").cast("decimal(10,0)")
    return [
        (over(F.sum("_rows")) - 1).alias("_n"),
        (over(F.max("_last")) - over(F.min("_first"))).cast(exact).alias("_sum"),
        (F.coalesce(over(F.sum(F.col("_squares").cast(exact))), none) + F.coalesce(over(F.sum(across * across)), none)).alias("_squares"),
        F.least(over(F.min("_min")), over(F.min("_across"))).alias("_min"),
        F.greatest(over(F.max("_max")), over(F.max("_across"))).alias("_max"),
        over(F.min_by("_touch", "_touch_seq")).alias("_touch"),
    ]


def _statistics() -> list[Column]:
    """Gap statistics, first touch and clicks from the totals of ``_day_totals``."""
    n = F.col("_n").cast("double")
    spread = (F.col("_n").cast("decimal(18,0)") * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("double")
    return [
        F.when(n >= 1, F.col("_sum").cast("double") / n).otherwise(0.0).alias("next_time_mean"),
        F.when(n >= 2, F.sqrt(spread / (n * (n - 1)))).otherwise(0.0).alias("next_time_std"),
        F.coalesce(F.col("_min").cast("double"), F.lit(0.0)).alias("next_time_min"),
        F.coalesce(F.col("_max").cast("double"), F.lit(0.0)).alias("next_time_max"),
        F.coalesce(F.col("_touch"), F.lit(0)).alias("TCH_TYP"),
        (F.col("_n") + 1).alias("user_click_times"),
    ]


def per_user_activity(events: DataFrame, span: int = DAY) -> DataFrame:
    """Gap statistics, first touch and clicks for every user with valid rows (no spine)."""
    return _per_day(per_second(events), span).groupBy(KEY).agg(*_day_totals()).select(KEY, *_statistics())


def activity_history(events: DataFrame, spine: DataFrame) -> DataFrame:
    """The activity columns as they stood at the end of each UTC day on which a spine user was active.

    An event counts from the date of its own time, however late it arrived.
    """
    first_seen = events.where(F.col("EVT_LBL").isNotNull()).groupBy(KEY, "EVT_LBL").agg(F.min("OCC_TIM").alias("OCC_TIM"))
    day = F.floor(F.col("_t") / DAY).alias("_day")
    new_labels = _seconds(first_seen).groupBy(KEY, day).agg(F.count("*").alias("_labels"))
    until = Window.partitionBy(KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = _per_day(per_second(events), DAY).join(new_labels, [KEY, "_day"], "left").join(spine.select(KEY), KEY)
    labels = F.coalesce(F.sum("_labels").over(until), F.lit(0)).alias("EVT_LBL_set_len")
    totals = days.select(KEY, "_day", labels, *_day_totals(lambda total: total.over(until)))
    return totals.select(KEY, F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "EVT_LBL_set_len", *_statistics())


def user_labels(events: DataFrame) -> DataFrame:
    """Every user's distinct non-null labels."""
    return events.where(F.col("EVT_LBL").isNotNull()).select(KEY, "EVT_LBL").distinct()


def distinct_label_counts(events: DataFrame) -> DataFrame:
    """USRID and EVT_LBL_set_len for users with at least one non-null label."""
    return user_labels(events).groupBy(KEY).agg(F.count("*").alias("EVT_LBL_set_len"))


def _on_spine(spine: DataFrame, block: DataFrame, fill: dict) -> DataFrame:
    return spine.select(KEY).join(block, KEY, "left").fillna(fill)


def user_activity(events: DataFrame, spine: DataFrame, span: int = DAY) -> DataFrame:
    """The seven activity columns for every spine user."""
    return activity_of(per_second(events), user_labels(events), spine, span)


def activity_of(seconds: DataFrame, labels: DataFrame, spine: DataFrame, span: int = DAY) -> DataFrame:
    """``user_activity`` from a log's ``per_second`` rows and ``user_labels``."""
    # Aggregate first, then join: per-user rows are small and never skewed.
    kinds = labels.groupBy(KEY).agg(F.count("*").alias("EVT_LBL_set_len"))
    users = _per_day(seconds, span).groupBy(KEY).agg(*_day_totals()).select(KEY, *_statistics())
    out = spine.select(KEY).join(kinds, KEY, "left").join(users, KEY, "left")
    out = out.fillna(0, subset=["EVT_LBL_set_len", "TCH_TYP", "user_click_times"]).fillna(0.0, subset=list(GAP_COLUMNS))
    return out.select(KEY, *ACTIVITY_COLUMNS)


def distinct_events(events: DataFrame, spine: DataFrame) -> DataFrame:
    return _on_spine(spine, distinct_label_counts(events), {"EVT_LBL_set_len": 0})


def click_counts(events: DataFrame) -> DataFrame:
    """USRID and user_click_times for users with valid rows."""
    return events.groupBy(KEY).agg(F.count("*").alias("user_click_times"))


def click_count(events: DataFrame, spine: DataFrame) -> DataFrame:
    return _on_spine(spine, click_counts(events), {"user_click_times": 0})


def event_label_count(events: DataFrame, spine: DataFrame) -> DataFrame:
    """EVT_LBL_len: every valid row counts, null labels included (same numbers as clicks)."""
    counts = events.groupBy(KEY).agg(F.count("*").alias("EVT_LBL_len"))
    return _on_spine(spine, counts, {"EVT_LBL_len": 0})


def first_touch(events: DataFrame, spine: DataFrame) -> DataFrame:
    """TCH_TYP of the user's first valid row by arrival; 0 without rows or for a null type."""
    first = (
        events.groupBy(KEY).agg(F.min_by("TCH_TYP", "seq").alias("TCH_TYP"))
    )
    return _on_spine(spine, first, {"TCH_TYP": 0})


def gap_stats(events: DataFrame, spine: DataFrame, span: int = DAY) -> DataFrame:
    return _on_spine(spine, per_user_activity(events, span).select(KEY, *GAP_COLUMNS), {c: 0.0 for c in GAP_COLUMNS})


def approx_distinct_events(events: DataFrame, spine: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null labels per spine user (0 without labels)."""
    est = (
        events.where(F.col("EVT_LBL").isNotNull())
        .groupBy(KEY)
        .agg(F.approx_count_distinct("EVT_LBL", rsd).alias("approx_set_len"))
    )
    return _on_spine(spine, est, {"approx_set_len": 0})
