"""Near-duplicate documents by SimHash, with candidate pairs found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm import golay
from clickscore.llm.components import connected_components
from clickscore.llm.row_filter import with_places, without_places
from clickscore.llm.storage import written

SEED = 42
#: Low bit and width of the fingerprint's three segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Shingles hashed at a time, and fingerprints of one key compared in one go.
SHINGLE_BATCH = 1 << 16
BUCKET_ROWS = 4096


def fingerprint(text: bytes, width: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(joined)]])[min(width, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLE_BATCH):
        spans = zip(starts[at : at + SHINGLE_BATCH].tolist(), ends[at : at + SHINGLE_BATCH].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, fingerprint as long) of every document; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(compute, "doc_id long, print long")


def segment_keys(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, row) pairs such that fingerprints up to ``distance`` (at most 5) bits apart share a key.

    A key joins codeword indices of two of the three segments. With 4 differing bits
    or fewer, some two segments have at most 2 of them together: one is equal, or each
    differs in one bit. Then one side's own index with any of the other's is enough.
    With 5, each of the two can have 2, and every index meets every other.
    """
    bits = prints.view(np.uint64)
    found = [golay.keys(((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64), width) for low, width in SEGMENTS]
    keys, rows = [], []
    for pair, (one, two) in enumerate(((0, 1), (0, 2), (1, 2))):
        a, b = found[one][:, :, None], found[two][:, None, :]
        used = (a >= 0) & (b >= 0)
        if distance <= 4:
            used[:, 1:, 1:] = False
        row, i, j = np.nonzero(used)
        keys.append((pair << 24) + (found[one][row, i] << 12) + found[two][row, j])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def spanning_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance`` bits under the same key (``keys`` sorted), without all pairs.

    Rows are compared at growing shifts; a pair already connected adds no link.
    """
    parent = np.arange(len(keys))
    bits = prints.view(np.uint64)

    def roots(at: np.ndarray) -> np.ndarray:
        up = parent[at]
        while (up != (above := parent[up])).any():
            up = above
        return up

    shift, left = 1, np.arange(max(0, len(keys) - 1))
    while len(left := left[left + shift < len(keys)]) and len(left := left[keys[left] == keys[left + shift]]):
        near = left[np.bitwise_count(bits[left] ^ bits[left + shift]) <= distance]
        one, two = roots(near), roots(near + shift)
        for a, b in zip(one[one != two].tolist(), two[one != two].tolist(), strict=True):
            while parent[a] != a:
                a = int(parent[a])
            while parent[b] != b:
                b = int(parent[b])
            parent[max(a, b)] = min(a, b)
        shift += 1
    top = roots(np.arange(len(keys))) if len(keys) else parent
    linked = np.flatnonzero(top != np.arange(len(keys)))
    return prints[top[linked]], prints[linked]


def link_buckets(rows: DataFrame, distance: int, most: int | None) -> DataFrame:
    """(key, left, right) links within each key of ``rows`` (key, print).

    Keys with over ``most`` rows are not compared: their rows come back with the
    key set and ``right`` null. Other rows have a null key.
    """

    def batch_of(key, left, right) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (key, left, right)], names=["key", "left", "right"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, large = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.int64)])
            if not len(keys):
                continue
            done = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            ready, held = (keys[:done], prints[:done]), (keys[done:], prints[done:])
            if most is not None:
                first = np.searchsorted(ready[0], ready[0])
                size = np.searchsorted(ready[0], ready[0], "right") - first
                over = (size > most) | (ready[0] == large)
                if len(held[0]) > most or len(held[0]) and held[0][0] == large:
                    large = int(held[0][0])
                    yield batch_of(held[0], held[1], pa.nulls(len(held[0]), pa.int64()))
                    held = (held[0][:0], held[1][:0])
                if over.any():
                    yield batch_of(ready[0][over], ready[1][over], pa.nulls(int(over.sum()), pa.int64()))
                ready = (ready[0][~over], ready[1][~over])
            left, right = spanning_links(*ready, distance)
            yield batch_of(pa.nulls(len(left), pa.int64()), left, right)
            keys, prints = held

    return rows.mapInArrow(link, "key long, left long, right long")


def links_between(prints: DataFrame, distance: int) -> DataFrame:
    """Links (left, right) that connect all distinct fingerprints ``print`` within ``distance`` bits.

    Only links that join separate groups are kept per key. A key with very many
    fingerprints is cut into parts, and every two parts are compared as a task's
    share of their own, so no group is held whole.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys, rows = segment_keys(values, distance)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "print"])

    keyed = prints.select("print").mapInArrow(emit, "key long, print long")
    found = written(link_buckets(keyed.repartition("key").sortWithinPartitions("key"), distance, BUCKET_ROWS), "bucket-links")
    links = found.where("key is null").select("left", "right")
    large = found.where("key is not null").select("key", F.col("left").alias("print"))
    sizes = written(large.groupBy("key").agg(F.ceil(F.count("*") * 2 / BUCKET_ROWS).alias("parts")), "large-keys")
    if sizes.isEmpty():
        return links
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = large.join(sizes, "key").withColumn("part", part).withColumn("other", other)
    block = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key")
    blocks = blocks.select(block, "print").repartition("key").sortWithinPartitions("key")
    return links.union(link_buckets(blocks, distance, None).select("left", "right"))


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of up to ``distance`` bits.

    The fingerprint is taken over shingles of ``width`` lower-cased words of the
    whole text, repeats included; a shorter text is one shingle, and a text
    without words (or null) has fingerprint zero, linked like any other. Equal
    fingerprints are collapsed before any comparison. Works for distances up to 5.
    Rows that repeat a doc_id are documents of their own; a null doc_id never names
    a group unless all its documents lack one. An empty table gives no rows.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group.
    """
    if not 0 <= distance <= 5:
        raise ValueError("the segment keys find pairs up to 5 bits apart")
    docs = written(fingerprints(docs, width), "fingerprints")
    prints = written(docs.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = written(connected_components(links_between(prints, distance)).withColumnRenamed("node", "print"), "fingerprint-groups")
    named = prints.join(groups, "print", "left").select("print", "first_id", F.coalesce("component", "print").alias("component"))
    named = written(named, "named-fingerprints")
    first = written(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "first-documents")
    group_of = written(named.join(first, "component").select("print", "component_id"), "component-of-fingerprint")
    digits = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return docs.join(group_of, "print").select("doc_id", digits, "component_id")


def first_of_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group (see ``near_duplicates``): the one stored first.

    Documents are told apart by their place in the stored table, so null and repeated
    doc_ids do no harm, and texts are read twice but never shuffled.
    """
    placed = with_places(docs)
    groups = near_duplicates(placed.select(F.col("place").alias("doc_id"), "text"), width, distance)
    return without_places(placed, groups.where("doc_id <> component_id").select(F.col("doc_id").alias("place")))
