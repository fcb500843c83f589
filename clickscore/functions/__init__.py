"""Column expressions shared by the jobs."""

from clickscore.functions.time import EVENT_TIME_SHAPE, event_time_problem, parse_event_time
from clickscore.functions.labels import LABEL_SEPARATOR, label_tokens

__all__ = ["EVENT_TIME_SHAPE", "event_time_problem", "parse_event_time", "LABEL_SEPARATOR", "label_tokens"]
