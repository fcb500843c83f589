"""Which users will click again within a week.

The log is its own teacher: at an earlier cut-off date, what users had done until
then is known, and so is who came back in the week after. A model trained at one
cut-off is tested at the next, and the newest one forecasts the week after the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.operators import activity, model
from clickscore.operators.model import BoostingParams
from clickscore.plans.features import FeatureInputs, profile_block
from clickscore.session import materialize

KEY = "USRID"
#: Days ahead that are forecast, and days between cut-off dates.
WEEK = 7


def cut_offs(inputs: FeatureInputs, days: list[int]) -> DataFrame:
    """Per spine user, ``features_<i>`` as they stood at the end of the i-th of ``days`` (since 1970) and ``returned_<i>``.

    Features are profile attributes and activity columns; ``returned`` is 1 for users with a click
    in the week after. One pass over the log serves all days.
    """
    history = activity.activity_history(inputs.events, inputs.spine).withColumn("_day", F.unix_date("day"))
    known = F.struct(*activity.ACTIVITY_COLUMNS)
    found = []
    for i, day in enumerate(days):
        found.append(F.max_by(known, F.when(F.col("_day") <= day, F.col("_day"))).alias(f"known_{i}"))
        found.append(F.max(F.col("_day").between(day + 1, day + WEEK).cast("int")).alias(f"back_{i}"))
    users = profile_block(inputs).join(history.groupBy(KEY).agg(*found), KEY, "left")

    def features(i: int) -> Column:
        done = [F.coalesce(F.col(f"known_{i}")[name].cast("double"), F.lit(0.0)) for name in activity.ACTIVITY_COLUMNS]
        return F.array(*inputs.attributes, *done).alias(f"features_{i}")

    returned = [F.coalesce(F.col(f"back_{i}"), F.lit(0)).alias(f"returned_{i}") for i in range(len(days))]
    return users.select(KEY, *(features(i) for i in range(len(days))), *returned)


def return_forecast(inputs: FeatureInputs, params: BoostingParams | None = None) -> DataFrame:
    """USRID, returned, test_score and forecast for every spine user.

    ``returned`` tells who clicked in the log's last week and ``test_score`` is the probability that a
    model trained a week earlier gave it; ``forecast`` is the probability for the week after the log's
    last day. Where all users of a training week did the same, that is the score. Without a log all are 0.
    """
    params = params or BoostingParams()
    last = inputs.events.agg(F.floor(F.max(F.unix_seconds("OCC_TIM")) / activity.DAY)).first()[0] or 0
    users = materialize(cut_offs(inputs, [last - 2 * WEEK, last - WEEK, last]))

    def frame(i: int) -> DataFrame:
        return users.select(KEY, F.col(f"returned_{i}").alias("FLAG"), F.col(f"features_{i}").alias("features"))

    def scores(i: int, name: str) -> DataFrame:
        """Scores at cut-off ``i`` + 1 from a model trained at cut-off ``i``."""
        least, most = frame(i).agg(F.min("FLAG"), F.max("FLAG")).first()
        if least == most:
            return users.select(KEY, F.lit(float(least or 0)).alias(name))
        return model.purchase_probability(model.fit(frame(i), params), frame(i + 1), name).select(KEY, name)

    returned = users.select(KEY, F.col("returned_1").alias("returned"))
    return returned.join(scores(0, "test_score"), KEY).join(scores(1, "forecast"), KEY)
