"""Reading the raw tables under declared schemas, and stored results.

The job's six inputs are two profile tables (``train_agg``, ``test_agg``), two
click logs (``train_log``, ``test_log``), the labels (``train_flg``) and the
users to score (``submit_sample``). They are read as Parquet or as
tab-separated text with a header; either way columns bind by name.
"""

from clickscore.sources.tables import (
    LABEL_SCHEMA,
    LOG_SCHEMA,
    SAMPLE_SCHEMA,
    TableSet,
    conform,
    read_table,
    read_tsv,
    write_tsv,
)

__all__ = [
    "LABEL_SCHEMA",
    "LOG_SCHEMA",
    "SAMPLE_SCHEMA",
    "TableSet",
    "conform",
    "read_table",
    "read_tsv",
    "write_tsv",
]
