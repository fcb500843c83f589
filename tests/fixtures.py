"""A small hand-worked input set written as the six Parquet tables.

All rows are made up for the tests. The log's file order differs from time
order, user 1 has four events out of time order, user 5 has an exact repeated
row, user 4 has no events, user 6 has no profile and user 9 is in no label
table.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

LABELS = [(1, 1), (2, 0), (3, 0), (4, 1)]
TO_SCORE = [5, 6]
PROFILES_TRAIN = [
    (1, 0.5, 1.0, -1.25, 0.0, 2.0),
    (2, -0.5, 0.0, None, 1.0, 1.0),
    (3, 1.5, 1.0, 0.75, 1.0, 0.0),
    (4, 0.0, 0.0, 2.0, 0.0, 2.0),
]
PROFILES_TEST = [(5, -2.0, 1.0, 0.25, 0.0, 1.0)]
LOG_TRAIN = [
    (1, "10-20-30", "2018-03-01 00:01:00", 2),
    (1, "10-20-30", "2018-03-01 00:00:00", 0),
    (2, "10-21-31", "2018-03-02 12:00:00", 0),
    (1, "11-10-32", "2018-03-01 00:00:10", 0),
    (3, "11-10-32", "2018-03-03 23:59:30", 2),
    (3, "10-21-31", "2018-03-04 00:00:30", 0),
    (1, "10-21-31", "2018-03-01 00:01:30", 0),
]
LOG_TEST = [
    (5, "10-20-30", "2018-03-05 08:00:00", 1),
    (5, "10-20-30", "2018-03-05 08:00:00", 1),
    (6, "11-10-32", "2018-03-06 09:00:00", 2),
    (9, "12-22-33", "2018-03-07 10:00:00", 0),
]

# Expected activity per spine user: set_len, mean, std, min, max, touch, clicks.
EXPECTED_ACTIVITY = {
    1: (3, 30.0, 20.0, 10.0, 50.0, 2, 4),
    2: (1, 0.0, 0.0, 0.0, 0.0, 0, 1),
    3: (2, 60.0, 0.0, 60.0, 60.0, 2, 2),
    4: (0, 0.0, 0.0, 0.0, 0.0, 0, 0),
    5: (1, 0.0, 0.0, 0.0, 0.0, 1, 2),
    6: (1, 0.0, 0.0, 0.0, 0.0, 2, 1),
}
# Expected token matrix: column name -> value per user 1..6.
EXPECTED_MATRIX = {
    "0_10": [3, 1, 1, -1, 2, 0], "0_11": [1, 0, 1, -1, 0, 1], "0_12": [0, 0, 0, -1, 0, 0],
    "1_10": [1, 0, 1, -1, 0, 1], "1_20": [2, 0, 0, -1, 2, 0], "1_21": [1, 1, 1, -1, 0, 0],
    "1_22": [0, 0, 0, -1, 0, 0], "2_30": [2, 0, 0, -1, 2, 0], "2_31": [1, 1, 1, -1, 0, 0],
    "2_32": [1, 0, 1, -1, 0, 1], "2_33": [0, 0, 0, -1, 0, 0],
}
# Expected pooling of stand-in vectors [token value, 1] per user.
EXPECTED_POOLING = {1: (58.75, 3.0), 2: (62.0, 3.0), 3: (57.5, 3.0), 4: (0.0, 0.0), 5: (60.0, 3.0), 6: (53.0, 3.0)}


def _profile_table(rows):
    names = ["USRID", "V1", "V2", "V3", "V4", "V5"]
    cols = list(zip(*rows))
    arrays = [pa.array(cols[0], pa.int64())] + [pa.array(c, pa.float64()) for c in cols[1:]]
    return pa.Table.from_arrays(arrays, names=names)


def _log_table(rows):
    u, e, t, c = zip(*rows)
    return pa.Table.from_arrays(
        [pa.array(u, pa.int64()), pa.array(e, pa.string()), pa.array(t, pa.string()), pa.array(c, pa.int32())],
        names=["USRID", "EVT_LBL", "OCC_TIM", "TCH_TYP"],
    )


def write_golden(folder: str, log_train=LOG_TRAIN, log_test=LOG_TEST, labels=LABELS) -> str:
    """Write the six tables below ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(_profile_table(PROFILES_TRAIN), f"{folder}/train_agg.parquet")
    pq.write_table(_profile_table(PROFILES_TEST), f"{folder}/test_agg.parquet")
    pq.write_table(_log_table(log_train), f"{folder}/train_log.parquet")
    pq.write_table(_log_table(log_test), f"{folder}/test_log.parquet")
    u, f = zip(*labels)
    pq.write_table(
        pa.Table.from_arrays([pa.array(u, pa.int64()), pa.array(f, pa.int32())], names=["USRID", "FLAG"]),
        f"{folder}/train_flg.parquet",
    )
    pq.write_table(
        pa.Table.from_arrays(
            [pa.array(TO_SCORE, pa.int64()), pa.array([0.5, None], pa.float64())], names=["USRID", "RST"]
        ),
        f"{folder}/submit_sample.parquet",
    )
    return folder
