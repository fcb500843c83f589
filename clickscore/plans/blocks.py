"""Feature blocks: the named parts from which the feature table is put together.

A block computes one row per spine user from the shared inputs and names the kind
of every feature it adds. The table follows the order of the list of blocks that
it is built from, so a caller adds a block of their own by adding it to the list:

    active = Block("active_days", lambda inputs: ..., {"active_days": "continuous"})
    feature_store(spark, tables, blocks=(*BLOCKS, active))
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from clickscore.plans.features import FeatureInputs

KEY = "USRID"
#: A column's kind, or (name, kind) of every feature in an array column.
Kinds = dict[str, str | list[tuple[str, str]]]


@dataclass(frozen=True)
class Block:
    """A named block: ``build`` returns USRID and the columns listed in ``kinds``.

    ``kinds`` may be a function of the inputs where it depends on them. Stored
    feature tables are told apart by the names and kinds of their blocks; give a
    block another name when its rule changes.
    """

    name: str
    build: Callable[[FeatureInputs], DataFrame]
    kinds: Kinds | Callable[[FeatureInputs], Kinds]

    def features(self, inputs: FeatureInputs) -> dict[str, list[tuple[str, str]]]:
        """(name, kind) of the features in each of the block's columns."""
        kinds = self.kinds(inputs) if callable(self.kinds) else self.kinds
        return {column: [(column, kind)] if isinstance(kind, str) else kind for column, kind in kinds.items()}


def check_columns(blocks: tuple[Block, ...], inputs: FeatureInputs) -> None:
    """Raise an error naming the block that uses a column name a second time."""
    used = {KEY, "FLAG"}
    for block in blocks:
        columns = block.features(inputs).keys()
        if again := used & columns:
            raise ValueError(f"feature block {block.name} uses column names a second time: {sorted(again)}")
        used |= columns


def assemble(blocks: tuple[Block, ...], inputs: FeatureInputs) -> DataFrame:
    """USRID, FLAG and every block's columns, one row per spine user.

    A block that misses or repeats a spine user stops the job with an error naming
    it. Names, kinds and block of the features are kept in the column metadata.
    """
    check_columns(blocks, inputs)
    table, columns, problems = inputs.spine, [], []
    for i, block in enumerate(blocks):
        features = block.features(inputs)
        rows = F.count("*").over(Window.partitionBy(KEY)).alias(f"_rows_{i}")
        table = table.join(block.build(inputs).select(KEY, *features, rows), KEY, "left")
        user = F.col(KEY).cast("string")
        problems += [
            F.when(F.col(f"_rows_{i}").isNull(), F.concat(F.lit(f"feature block {block.name} misses user "), user)),
            F.when(F.col(f"_rows_{i}") > 1, F.concat(F.lit(f"feature block {block.name} repeats user "), user)),
        ]
        for column, named in features.items():
            names, kinds = zip(*named, strict=True) if named else ((), ())
            columns.append(F.col(column).alias(column, metadata={"names": list(names), "kinds": list(kinds), "block": block.name}))
    problem = reduce(lambda a, b: F.coalesce(a, b), problems, F.lit(None).cast("string"))
    key = F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(F.col(KEY)).cast("long")
    return table.select(key.alias(KEY), "FLAG", *columns)


def kinds_from_schema(table: DataFrame) -> list[tuple[str, str]]:
    """(name, kind) of every feature from a feature table's column metadata, in order."""
    found = [f.metadata for f in table.schema.fields if "names" in (f.metadata or {})]
    return [pair for m in found for pair in zip(m["names"], m["kinds"], strict=True)]


def block_columns(table: DataFrame) -> dict[str, list[str]]:
    """The columns of each block of a feature table, in order."""
    found: dict[str, list[str]] = {}
    for field in table.schema.fields:
        if "block" in (field.metadata or {}):
            found.setdefault(field.metadata["block"], []).append(field.name)
    return found
