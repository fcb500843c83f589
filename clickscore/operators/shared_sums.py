"""Adding up arrays over tasks that run at the same time, through files in the shared folder."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

import numpy as np
from pyarrow import fs
from pyspark import BarrierTaskContext
from pyspark.sql import SparkSession

#: Seconds between looks for the other tasks' files; the wait doubles up to the second number.
WAIT = (0.002, 0.1)


def task_number(spark: SparkSession, rows: int, rows_per_task: int, beside: int = 1) -> int:
    """How many tasks to spread ``rows`` over: as many as can run at once at most, since each waits for all others.

    ``beside`` such stages running side by side get an equal share of the cores.
    """
    return max(1, min(-(-rows // rows_per_task), spark.sparkContext.defaultParallelism // beside))


def sums_over(tasks: int, root: str) -> Callable[[np.ndarray], np.ndarray]:
    """What adds up arrays over ``tasks`` tasks; a single one needs no barrier stage and has the sum at hand."""
    return SharedSums(root) if tasks > 1 else lambda values: values


class SharedSums:
    """Gives every task of a barrier stage the sum of the arrays that all of them pass in, call by call.

    The stage's own exchange takes a second a call, which is far too slow for the
    thousands of small sums of a model fit. The tasks use it once, to agree on a
    folder below ``root``; a repeated stage gets another. Each task removes its own
    file as soon as every other task has read it.
    """

    def __init__(self, root: str):
        task = BarrierTaskContext.get()
        run = task.allGather(uuid.uuid4().hex)
        self.part, self.parts, self.step = task.partitionId(), len(run), 0
        self.system, folder = fs.FileSystem.from_uri(root)
        self.folder = f"{folder}/{run[0]}"
        self.system.create_dir(self.folder, recursive=True)

    def path(self, step: int, part: int) -> str:
        return f"{self.folder}/{step}-{part}"

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """The sum over all tasks; ``values`` must have the same shape in each."""
        self.step += 1
        with self.system.open_output_stream(self.path(self.step, self.part), compression=None) as stream:
            stream.write(values.tobytes())
        total = np.zeros_like(values)
        for part in range(self.parts):
            total += values if part == self.part else self.read(self.path(self.step, part), values)
        # Whoever wrote for this step has read all of the step before.
        if self.step > 1:
            self.system.delete_file(self.path(self.step - 1, self.part))
        return total

    def read(self, path: str, like: np.ndarray) -> np.ndarray:
        """Another task's array, once its file is complete."""
        wait, longest = WAIT
        while self.system.get_file_info(path).size != like.nbytes:
            time.sleep(wait)
            wait = min(2 * wait, longest)
        with self.system.open_input_stream(path, compression=None) as stream:
            return np.frombuffer(stream.read(), like.dtype).reshape(like.shape)
