"""Event-label tokens.

An event label names a clicked menu item as tokens joined by ``-``: level 0,
1, 2 of a hierarchy (``226-267-1120``). Labels are split fully, at any depth,
and pieces are kept exactly as stored; an empty piece is an empty token.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = "-"


def label_tokens(label: Column, separator: str = LABEL_SEPARATOR) -> Column:
    """All tokens of a label, trailing empty pieces included; null for a null label."""
    return F.split(label, re.escape(separator), -1)
