"""Dropping rows of a stored table by their place in its files, without moving the rows that stay.

What is dropped is written as one list of row positions per file of the table. A task
that reads the table loads the lists of the files it reads and leaves those rows
out, so the rows themselves are never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.storage import written
from clickscore.llm.warc import NewFile
from clickscore.session import fresh_path
from clickscore.sources.log import rank_files, with_file_rank

#: Bits for the position within a file; the number of the file stands above them.
ROW_BITS = 40


def with_places(table: DataFrame) -> DataFrame:
    """``table`` with ``place``: a number for each row from its file and position, the same at every reading.

    A table that isn't read straight from files is stored first.
    """
    try:
        rows = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return with_places(written(table, "placed-rows"))
    ranked = with_file_rank(rows, rank_files(table.sparkSession, table.inputFiles()))
    return ranked.withColumn("place", F.shiftleft("_file_rank", ROW_BITS) + F.col("_row")).drop("_file", "_row", "_file_rank")


def without_places(placed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``placed`` (see ``with_places``) whose ``place`` isn't among ``dropped``, without that column."""
    folder = fresh_path(placed.sparkSession, "llm", "dropped-rows")
    schema = placed.drop("place").schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = number = None
        for batch in batches:
            places = batch.column(0).to_numpy()
            for n in np.unique(places >> ROW_BITS):
                if n != number:
                    if file:
                        file.close()
                    file, number = NewFile(f"{folder}/{n}"), n
                    yield pa.RecordBatch.from_pydict({"file": pa.array([n])})
                file.write(places[places >> ROW_BITS == n].astype("<i8").tobytes())
        if file:
            file.close()

    by_file = dropped.select("place").repartition(F.shiftright("place", ROW_BITS)).sortWithinPartitions("place")
    written(by_file.mapInArrow(write, "file long"), "files-with-dropped-rows")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        number, gone = None, np.empty(0, np.int64)
        for batch in batches:
            places = batch.column(batch.num_columns - 1).to_numpy()
            stays = np.ones(len(places), bool)
            for n in np.unique(places >> ROW_BITS):
                if n != number:
                    number, gone = n, np.empty(0, np.int64)
                    if system.get_file_info(f"{root}/{n}").type == fs.FileType.File:
                        with system.open_input_stream(f"{root}/{n}", compression=None) as stream:
                            gone = np.frombuffer(stream.read(), "<i8")
                stays &= ~np.isin(places, gone)
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(stays))

    return placed.select(*(f"`{c}`" for c in schema.names), "place").mapInArrow(keep, schema)
