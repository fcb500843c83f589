"""Packing documents into fixed-size token sequences by minimum bin slack."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens whose documents a task holds before it packs them.
POOL_TOKENS = 4 << 20
ROWS_PER_BATCH = 10_000
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: How byte-level BPE vocabularies cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Text to token ids for a tokenizer definition (JSON), without added special tokens.

    Byte-level BPE whose merges rank by id runs in a merge engine about five
    times as fast with equal ids; any other model runs as defined.
    """
    spec = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)

    def as_defined(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    vocab = model.get("vocab")
    plain = model.get("type") == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if plain and not spec.get("normalizer"):
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = [vocab["".join(pair)] for pair in pairs]
        if ids == sorted(ids) and not model.get("ignore_merges"):
            # The public byte alphabet: printable bytes stand for themselves, the others follow from code point 256.
            printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
            others = [b for b in range(256) if b not in printable]
            byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
            special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
            ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
            fast = tiktoken.Encoding("defined", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

            def merged(text: str) -> np.ndarray:
                try:
                    return fast.encode_to_numpy(text, allowed_special="all")
                except ValueError:  # the engine gives up on white space of some hundred thousand characters
                    return as_defined(text)

            return merged
    return as_defined


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` closest, the longest piece included.

    A bit set holds the sums that the lengths seen so far can reach; copies of a
    length enter in powers of two. The sets before each step lead back from the
    best sum to its counts.
    """
    longest = max(counts)
    room, chosen = capacity - longest, defaultdict(int, {longest: 1})
    reach, full, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        left, many = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(many, left)
            steps.append((length, take, reach))
            reach |= reach << take * length & full
            left, many = left - take, 2 * many
        if reach >> room & 1:
            break
    at = reach.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += take
            at -= take * length
    return chosen


class Packer:
    """Packs the documents of one task; ``rows`` collects a row per piece."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list] = defaultdict(list)
        self.tokens, self.rows = 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place a document's full sequences at once and keep its rest for packing."""
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self._keep((doc_id, whole, ids[whole:].copy(), len(ids)))

    def _keep(self, piece: tuple) -> None:
        self.pool[len(piece[2])].append(piece)
        self.tokens += len(piece[2])

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.tokens -= length
        return piece

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def pack(self) -> None:
        """Fill sequences while the pool can fill one; cut a piece only to close a last gap."""
        while self.tokens >= self.capacity:
            counts = {length: len(pieces) for length, pieces in self.pool.items()}
            chosen = fullest(counts, self.capacity)
            gap = self.capacity - sum(length * n for length, n in chosen.items())
            for _ in range(1 if gap else min(counts[length] // n for length, n in chosen.items())):
                pieces = [self._take(length) for length, n in chosen.items() for _ in range(n)]
                while gap:
                    doc_id, start, ids, total = self._take(max(self.pool))
                    cut = min(gap, len(ids))
                    pieces.append((doc_id, start, ids[:cut], total))
                    if cut < len(ids):
                        self._keep((doc_id, start + cut, ids[cut:], total))
                    gap -= cut
                self._place(pieces)

    def finish(self) -> None:
        """Put what is left, less than one sequence, into sequences of falling powers of two, which need no padding."""
        self.pack()
        left = [self._take(length) for length in sorted(self.pool, reverse=True) for _ in range(len(self.pool[length]))]
        size = sum(len(piece[2]) for piece in left)
        while size:
            room, pieces = 1 << size.bit_length() - 1, []
            size -= room
            while room:
                doc_id, start, ids, total = left.pop()
                cut = min(room, len(ids))
                pieces.append((doc_id, start, ids[:cut], total))
                if cut < len(ids):
                    left.append((doc_id, start + cut, ids[cut:], total))
                room -= cut
            self._place(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document, with ``end_id`` after it, into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer definition (JSON), read where the job
    starts. Each task packs the documents of its own partition: long documents
    fill sequences by themselves, and their rests are combined so that a sequence
    fills exactly. Every sequence is full or, at a task's end, a power of two long,
    so none needs padding. A null or empty text is its end token alone.

    Returns one row per piece: doc_id, start (tokens of its document before it),
    length, ids_crc32 (over little-endian 32-bit ids), doc_tokens, sequence_id, offset.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*packer.rows, strict=True)]
            packer.rows = []
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, np.append(encode(text.as_py() or ""), np.uint32(end_id)))
                if packer.tokens >= POOL_TOKENS:
                    packer.pack()
                if len(packer.rows) >= ROWS_PER_BATCH:
                    yield rows()
        packer.finish()
        if packer.rows:
            yield rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
