"""Mixing sources: weights raked to source, language and topic targets, then documents sampled by them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.llm.storage import written

DIMENSIONS = ("source", "lang", "topic")
ROUNDS = 10


def form_of(text: Column) -> Column:
    """A document's topic where none is recorded: table, symbols or prose, by the marks in its text."""

    def share(mark: str) -> Column:
        return (F.length(text) - F.length(F.replace(text, F.lit(mark)))) / F.greatest(F.length(text), F.lit(1))

    return F.when(share("|") > 0.01, "table").when(share("###") + share("%%%") > 0.01, "symbols").otherwise("prose")


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None, evenness: float, rounds: int = ROUNDS) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``weight``: shares of the mix that meet the targets of every dimension.

    Iterative proportional fitting scales the weights to one dimension's target
    shares after the other. A dimension without targets aims at its present shares
    raised to the power 1 - ``evenness``: 0 keeps them, 1 makes all values equal.
    Values missing from given targets get nothing. Only proportions matter, in the
    targets as in the weights.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name in DIMENSIONS:
        own, goal = Window.partitionBy(name), (targets or {}).get(name)
        if goal is None:
            cells = cells.withColumn(f"{name}_goal", F.pow(F.sum("tokens").over(own), F.lit(1 - evenness)))
        else:
            share = reduce(lambda rest, pair: F.when(F.col(name) == pair[0], float(pair[1])).otherwise(rest), goal.items(), F.lit(0.0))
            cells = cells.withColumn(f"{name}_goal", share)
    for _ in range(rounds):
        for name in DIMENSIONS:
            total = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"{name}_goal") / total).otherwise(0.0))
    return cells.select(*DIMENSIONS, "tokens", "weight")


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, evenness: float = 0.2, rate: float = 1.0) -> DataFrame:
    """Weigh and sample documents so that the mix comes close to its targets (see ``rake``).

    Documents are counted in tokens of four bytes per cell of source, language and
    topic (the form of the text). A cell's documents are wanted ``rate`` times its
    target share over its present share: where that is below 1 it is the probability
    of keeping a document; where it is above, documents repeat, as often as its whole
    part says and once more with the rest as probability. The choice depends on the
    doc_id alone and repeats. Null sources and languages are values of their own; a
    null text counts as empty, and every document has at least one token.

    Returns ``doc`` (the row as it was), topic, tokens, weight (its cell's share of
    the mix), probability (of being in the sample), sampled, and copies: how often
    the sample holds the document.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokens = F.greatest(F.ceil(F.octet_length(text) / 4), F.lit(1)).cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), form_of(text).alias("topic"), tokens.alias("tokens"))
    rows = rows.select("*", F.col("doc.source").alias("source"), F.col("doc.lang").alias("lang"))
    cells = written(rake(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), targets, evenness), "mix-cells")
    total = cells.agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight")).first()
    share = (F.col("weight") / F.lit(float(total["weight"] or 1))).alias("weight")
    wanted = (rate * share / (F.col("tokens") / F.lit(float(total["tokens"] or 1)))).alias("wanted")
    cells = cells.select(*(F.col(d).alias(f"cell_{d}") for d in DIMENSIONS), share, wanted)
    same = reduce(lambda a, b: a & b, (F.col(d).eqNullSafe(F.col(f"cell_{d}")) for d in DIMENSIONS))
    place = F.pmod(F.xxhash64(F.col("doc.doc_id"), F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    whole = F.floor("wanted")
    copies = whole + (place < F.col("wanted") - whole).cast("long")
    probability = F.least(F.lit(1.0), F.col("wanted")).alias("probability")
    return rows.join(cells, same).select("doc", "topic", "tokens", "weight", probability, (copies > 0).alias("sampled"), copies.alias("copies"))


def sample(mixed: DataFrame) -> DataFrame:
    """The documents of a mix as they were, each as often as its ``copies`` say."""
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return mixed.where("sampled").select("doc", times.alias("copy")).select("doc.*")
