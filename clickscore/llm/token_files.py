"""Documents as token ids in binary files, found by doc_id through a minimal perfect hash.

A shard is two files. ``<name>.ids`` holds nothing but the ids of its documents, one
after another, as little-endian unsigned integers of 2 or 4 bytes, so it can be
mapped into memory as it is. ``<name>.index`` holds, as NumPy arrays:

    seeds        the hash function: one number per different doc_id
    fingerprint  per slot, 32 bits of its doc_id
    document     per slot, the number of its first document in the shard
    starts       where each document begins, in ids, and where the last one ends
    unnamed      how many documents without a doc_id stand first

A doc_id leads to its slot, the slot to the document, the document to its ids: a
fixed number of steps however many documents there are.
"""

from __future__ import annotations

import io
import json
import string
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscore.llm import perfect_hash
from clickscore.llm.storage import written
from clickscore.llm.warc import NewFile
from clickscore.session import fresh_path

#: Bytes of ids after which a task starts its next shard.
SHARD_BYTES = 256 << 20
#: Words whose ids a worker remembers, and the longest of them.
KNOWN_WORDS = 1 << 20
KNOWN_LENGTH = 64
CLOSING_MARKS = string.punctuation.replace("'", "")
SHARD = "place long, path string, first long, last long, tokens long"
#: Bytes read ahead of a document, since most readers go on with the next one.
READ_AHEAD = 1 << 20


class WordIds(dict):
    """The ids (as bytes) of every word asked for, put together from those of its letters and its closing marks."""

    def __init__(self, definition: str, kind: np.dtype):
        super().__init__()
        self.encode, self.model, self.kind = text_encoder(definition, kind), Tokenizer.from_str(definition).model, kind

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(CLOSING_MARKS)
        if word != letters and letters.isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        elif not (letters.isascii() and letters.isalpha()):
            ids = self.encode(word)
        elif word.islower():  # nothing to normalise or part: straight to the vocabulary's model
            ids = np.array([token.id for token in self.model.tokenize(word)], self.kind).tobytes()
        else:
            ids = self[word.lower()]
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) <= KNOWN_LENGTH:
            self[word] = ids
        return ids


@cache  # a worker keeps the words it knows from task to task
def word_encoder(definition: str, kind: np.dtype) -> Callable[[str], bytes]:
    """Text to ids (as bytes of ``kind``) for tokenizers of uncased words.

    Such a tokenizer drops white space and case and parts letters from punctuation, so
    a text's ids are those of its words one after another.
    """
    known = WordIds(definition, kind)
    return lambda text: b"".join([known[word] for word in text.replace("\n", " ").split(" ")])


def text_encoder(definition: str, kind: np.dtype) -> Callable[[str], bytes]:
    """Text to ids (as bytes of ``kind``) for any tokenizer."""
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, kind).tobytes()


class ShardWriter:
    """Writes documents, which come in order of their doc_id, to one shard."""

    def __init__(self, folder: str, kind: np.dtype):
        self.path, self.kind = f"{folder}/{uuid.uuid4().hex}", kind
        self.file, self.keys, self.starts = NewFile(f"{self.path}.ids"), [], [0]

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.file.write(ids)
        self.keys.append(doc_id)
        self.starts.append(self.file.size // self.kind.itemsize)

    def close(self, place: int) -> tuple:
        """Finish both files; returns the shard's row (see ``SHARD``)."""
        self.file.close()
        unnamed = self.keys.count(None)
        keys, document = np.unique(np.array(self.keys[unnamed:], np.int64), return_index=True)
        seeds = perfect_hash.build(keys)
        slot = perfect_hash.slots(seeds, keys) if len(keys) else keys
        fingerprint, documents = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64)
        fingerprint[slot], documents[slot] = perfect_hash.fingerprints(keys), document + unnamed
        index = io.BytesIO()
        np.savez(index, seeds=seeds, fingerprint=fingerprint, document=documents, starts=np.array(self.starts), unnamed=unnamed)
        sidecar = NewFile(f"{self.path}.index")
        sidecar.write(index.getvalue())
        sidecar.close()
        return place, self.path, self.keys[0], self.keys[-1], self.starts[-1]


class ShardReader:
    """Looks documents up in one shard."""

    def __init__(self, path: str, kind: np.dtype):
        self.kind = kind
        system, name = fs.FileSystem.from_uri(path)
        with system.open_input_stream(f"{name}.index", compression=None) as stream:
            index = np.load(io.BytesIO(stream.read()))
        self.seeds, self.fingerprint, self.document = index["seeds"], index["fingerprint"], index["document"]
        self.starts, self.unnamed = index["starts"], int(index["unnamed"])
        self.next = np.append(np.unique(self.document), len(self.starts) - 1)
        self.ids, self.held, self.held_from = system.open_input_file(f"{name}.ids"), b"", 0

    def find(self, doc_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``doc_ids``, number of a document that has this doc_id), ascending; none for those not in the shard."""
        missing = doc_ids.is_null().to_numpy(zero_copy_only=False)
        keys = doc_ids.fill_null(0).to_numpy()
        first, end = np.zeros(len(keys), np.int64), np.where(missing, self.unnamed, 0)
        if len(self.seeds):
            slot = perfect_hash.slots(self.seeds, keys)
            held = ~missing & (self.fingerprint[slot] == perfect_hash.fingerprints(keys))
            first[held] = self.document[slot[held]]
            end[held] = self.next[np.searchsorted(self.next, first[held], "right")]
        count = end - first
        asked = np.repeat(np.arange(len(keys)), count)
        return asked, first[asked] + np.arange(len(asked)) - np.repeat(np.cumsum(count) - count, count)

    def read(self, document: int) -> np.ndarray:
        """The ids of a document."""
        start, end = (self.starts[document : document + 2] * self.kind.itemsize).tolist()
        if not self.held_from <= start <= end <= self.held_from + len(self.held):
            self.ids.seek(start)
            self.held, self.held_from = self.ids.read(max(end - start, READ_AHEAD)), start
        return np.frombuffer(self.held[start - self.held_from : end - self.held_from], self.kind)


def write_documents(docs: DataFrame, tokenizer: str, folder: str, end_id: int, by_word: bool = False) -> tuple[DataFrame, np.dtype]:
    """Write the ids of every document, ``end_id`` after each, to shards below ``folder`` in ascending doc_id order.

    ``by_word`` says that the tokenizer is one of uncased words (see ``word_encoder``).
    Returns the table of shards (see ``SHARD``), whose ``place`` gives their order,
    and the type of the ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    highest = max([end_id, *json.loads(definition)["model"]["vocab"].values(), *(t["id"] for t in json.loads(definition).get("added_tokens") or [])])
    kind = np.dtype("<u2" if highest < 1 << 16 else "<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (word_encoder if by_word else text_encoder)(definition, kind)
        end, shard, rows = np.array([end_id], kind).tobytes(), None, []
        place = TaskContext.get().partitionId() << 24
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard = shard or ShardWriter(folder, kind)
                shard.add(doc_id, encode(text.as_py() or "") + end)
                if shard.file.size >= SHARD_BYTES:
                    rows.append(shard.close(place + len(rows)))
                    shard = None
        if shard:
            rows.append(shard.close(place + len(rows)))
        if rows:
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=[c.split()[0] for c in SHARD.split(", ")])

    # Rows that share a doc_id stand by the hash of their text, so a repeated task writes the same order.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("hash"))
    ordered = texts.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash").select("doc_id", "text")
    return written(ordered.mapInArrow(write, SHARD), "token-shards"), kind


def read_documents(shards: DataFrame, kind: np.dtype, keys: DataFrame) -> DataFrame:
    """Look up every different ``doc_id`` of ``keys`` in the shards.

    Returns a row for each document found: doc_id, start (ids of all documents
    before it, over all shards), n_tokens and ids_crc32 (over 32-bit ids).
    """
    before = F.sum("tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    # One row per shard of a quarter of a gigabyte, so the list is short at any size.
    table = shards.select("path", "first", "last", F.coalesce(before, F.lit(0)).alias("start"), "place").orderBy("place").collect()
    low = np.iinfo(np.int64).min
    first, last = (np.array([low if row[name] is None else row[name] for row in table], np.int64) for name in ("first", "last"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0).fill_null(low).to_numpy()
            begin, end = np.searchsorted(last, wanted), np.searchsorted(first, wanted, "right")
            count = np.maximum(end - begin, 0)  # more than one where a doc_id goes on in the next shard
            row = np.repeat(np.arange(len(wanted)), count)
            shard = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays([pa.array(shard), batch.column(0).take(pa.array(row))], names=["shard", "doc_id"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = reader = None
        for batch in batches:
            shards, doc_ids = batch.column(0).to_numpy(), batch.column(1)
            for shard in np.unique(shards).tolist():
                if shard != opened:
                    opened, reader = shard, ShardReader(table[shard]["path"], kind)
                begin, end = np.searchsorted(shards, [shard, shard + 1])
                asked, documents = reader.find(doc_ids[begin:end])
                sums = [crc32(reader.read(document).astype("<u4")) for document in documents.tolist()]
                starts = reader.starts[documents]
                columns = [doc_ids[begin:end].take(pa.array(asked)), table[shard]["start"] + starts, reader.starts[documents + 1] - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    routed = keys.select(F.col("doc_id").cast("long")).distinct().mapInArrow(route, "shard long, doc_id long")
    spread = routed.repartition(max(1, len(table)), "shard").sortWithinPartitions("shard", "doc_id")
    return spread.mapInArrow(look_up, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_and_read(docs: DataFrame, tokenizer: str, end_id: int, by_word: bool = False) -> DataFrame:
    """Write all documents to token files in the shared folder and read every one back by its doc_id.

    A null text counts as empty and is its end id alone. Documents without a doc_id
    stand first, rows that share one follow each other, and each comes back as a row
    of its own. An empty table gives no rows, and other columns are ignored.
    """
    shards, kind = write_documents(docs, tokenizer, fresh_path(docs.sparkSession, "llm", "token-files"), end_id, by_word)
    return read_documents(shards, kind, docs)
