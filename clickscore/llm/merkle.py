"""Merkle manifest of a document table: a tree of hashes per source and one over the sources.

Every document is a leaf, every three neighbouring nodes hash to their parent. The
nodes of a level are kept as one string of hex digests per aligned block of a tree,
so parents are hashes of fixed-width pieces of the string and a node's siblings are
the pieces beside it. A block yields one digest; the digests of a tree's blocks are
the nodes of its next stage, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.llm.storage import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Hex digits of a digest, children of a node, levels that a block spans.
DIGITS, FAN, LEVELS = 64, 3, 5
BLOCK = FAN**LEVELS


def leaf_hash(fields: dict[str, Column]) -> Column:
    """SHA-256 over the fields in order: ``-`` for null, else the value's length in bytes, a colon and the value."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields.values())), 256)


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place (from 0) within ``tree`` by ``order``, and ``size``, the rows of the tree.

    Rows are sorted into ranges over all tasks; a range starts where the tree's
    rows in earlier ranges end, so a tree of any size is spread.
    """
    ranged = written(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "tree-ranges")
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return ranged.join(starts, ["tree", "range"]).withColumn("at", F.col("start") + within - 1).drop("range", "start")


def parents(level: Column) -> Column:
    """The next level's string: a hash for every three digests in turn, the last of fewer if need be."""
    width = FAN * DIGITS
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "")


def siblings(levels: Column, at: Column) -> Column:
    """For each level of a block below its top, the digests left and right of the node above place ``at``."""

    def beside(level: Column, i: Column) -> Column:
        node = F.floor(at / F.element_at(F.array(*[F.lit(FAN**n) for n in range(LEVELS)]), i + 1)).cast("int")
        before = node % FAN
        left = F.substring(level, (node - before) * DIGITS + 1, before * DIGITS)
        return F.struct(left.alias("left"), F.substring(level, (node + 1) * DIGITS + 1, (FAN - 1 - before) * DIGITS).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def stages(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every stage of the trees of ``nodes`` (tree, at, size, digest and more), the last one block a tree.

    Blocks hold their nodes in order and the string of every level.
    """
    found = []
    more = [c for c in nodes.columns if c not in ("tree", "at", "size", "digest")]
    left = nodes.agg(F.max("size")).first()[0] or 0
    while not found or left > 1:
        members = F.sort_array(F.collect_list(F.struct("at", "digest", *more))).alias("nodes")
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.max("size").alias("size"), members)
        digests = F.array_join(F.transform("nodes", lambda n: n["digest"]), "")
        # A level is needed for each power of three that the tree's nodes exceed.
        steps = sum(((F.col("size") > FAN**n).cast("int") for n in range(LEVELS)), F.lit(0))
        up = F.slice(F.array(*[F.lit(n) for n in range(LEVELS)]), F.lit(1), steps)
        levels = F.aggregate(up, F.array(digests), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
        blocks = written(blocks.withColumn("levels", levels), "tree-blocks")
        found.append(blocks)
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes, more, left = blocks.select("tree", F.col("block").alias("at"), size, F.element_at("levels", -1).alias("digest")), [], -(-left // BLOCK)
    return found


def with_paths(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every node of the first stage with its ``path``: its siblings on each level up to the root.

    ``above`` holds, per tree, the path from its root on, and columns to carry along.
    """
    carried = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for stage in reversed(blocks):
        nodes = stage.join(above, ["tree", "block"]).select("tree", "levels", "path", *carried, F.posexplode("nodes").alias("place", "node"))
        path = F.concat(siblings(F.col("levels"), F.col("place")), F.col("path")).alias("path")
        above = nodes.select("tree", F.col("node.at").alias("block"), "node", path, *carried)
    return above.select("tree", "node.*", "path", *carried)


def dataset_manifest(docs: DataFrame, found: dict[str, Column] | None = None) -> DataFrame:
    """Hash every document into a tree per source and check the documents as ``found`` now against the root.

    A leaf covers doc_id, source, lang, n_chars and text. ``found`` replaces columns
    by what a later reading of a document gives (default: nothing changed); its leaf
    is folded with the original siblings up to the root. Leaves stand by doc_id,
    nulls first, and rows that share a doc_id by their hash; sources stand by their
    bytes, null first. A lone node is its own root. An empty table gives no rows, and
    other columns are ignored.

    Returns doc_id, leaf, subroot (of the source), root, proof_sha256 (hash of all
    siblings from leaf to root), folded_root and verified.
    """
    fields = {name: F.col(f"`{name}`") for name in FIELDS}
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = docs.select(tree, "doc_id", leaf_hash(fields).alias("digest"), leaf_hash(fields | (found or {})).alias("now"))
    sources = stages(placed(written(leaves, "leaves"), "doc_id", "digest"))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.element_at("levels", -1).alias("digest"))
    corpus = stages(placed(subroots, "source"))
    end = F.array().cast("array<struct<left:string,right:string>>").alias("path")
    top = corpus[-1].select("tree", end, F.element_at("levels", -1).alias("root"))
    roots = with_paths(corpus, top).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "path", "root")
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("now"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    rows = with_paths(sources, written(roots, "source-roots")).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root")
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
