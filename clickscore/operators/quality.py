"""Data-quality side outputs: repeated rows, orphan users, missing profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "USRID"


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows stored at least twice (null equal to null) with their copies.

    Grouping on all four columns spreads even a hot user's rows over many tasks.
    """
    cols = [KEY, "EVT_LBL", "OCC_TIM", "TCH_TYP"]
    return raw.groupBy(*cols).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def orphan_users(events: DataFrame, spine: DataFrame) -> DataFrame:
    """Users with valid log rows who are not on the spine: events, first and last time."""
    per_user = events.groupBy(KEY).agg(
        F.count("*").alias("events"), F.min("OCC_TIM").alias("first_time"), F.max("OCC_TIM").alias("last_time")
    )
    return per_user.join(spine.select(KEY), KEY, "left_anti")


def users_without_profile(spine: DataFrame, profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Spine users with no profile row: USRID, FLAG and their valid events (0 if none)."""
    missing = spine.join(profiles.select(KEY), KEY, "left_anti")
    counts = events.groupBy(KEY).agg(F.count("*").alias("events"))
    return missing.join(counts, KEY, "left").fillna(0, subset=["events"]).select(KEY, "FLAG", "events")
