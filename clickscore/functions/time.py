"""Event-time parsing.

A valid event time is ``year-month-day hour:minute:second`` with a four-digit
year and one or two digits for every other field, single separators and
nothing around it, naming a real calendar date with hour 0-23 and minute and
second 0-59. It is wall-clock time read as UTC, whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted text shape; the cast checks that date and time exist.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of a valid event time, null for null or invalid text.

    The zone is appended to the text, so that of the session never applies. A cast
    takes a fraction of the time of a parser with a pattern.
    """
    return F.when(text.rlike(EVENT_TIME_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def with_parsed_time(df: DataFrame, text: str = "OCC_TIM", name: str = "ts") -> DataFrame:
    """Add ``name``, the parsed time of column ``text``, evaluated once per row.

    The parse is produced by a one-element generator: a later filter on the
    result cannot be pushed below it, so the optimizer does not copy the
    parse into the filter and evaluate it twice.
    """
    return df.select("*", F.explode(F.array(parse_event_time(F.col(text)))).alias(name))


def event_time_problem(text: Column, parsed: Column) -> Column:
    """'null' for a missing time, 'unparseable' for invalid text, null when valid."""
    return F.when(text.isNull(), F.lit("null")).when(parsed.isNull(), F.lit("unparseable"))
