"""Token ids of whole texts, encoded word by word, and a compact block format for storing them.

Block format (patched frame of reference): ids go in blocks of 1,024. A block stores its smallest id, then
every id less that minimum in a fixed number of bits. The width is the narrowest that holds nine tenths of the block; the
high bits of larger values follow as exceptions (position, value). An index holds the byte at which each block starts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.words import Hasher
from regioncast.session import new_work_dir

BLOCK = 1024
LANES = BLOCK // 64
PERCENTILE = 90
SEGMENT_IDS = 1 << 20
CACHED_WORDS = 1 << 20
HEADER = np.dtype([("least", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])
SCHEMA = ("shard int, segment int, ids_before long, doc_ids array<long>, lengths array<int>, block_starts array<int>, "
          "data binary")


def default_vocabulary() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes columns of texts, each distinct word once, with a tokenizer that drops case and white space.

    Such a tokenizer gives a text the ids of its words in order. Words of Latin letters, with or without closing
    marks, need no normalising beyond lower case and go straight to the tokenizer's model. Tokenizers that work
    otherwise, as a probe shows, encode each text whole, and so do texts that hold the name of a special token.
    """

    PROBE = ["Ab cd", "Ab", "cd", "\u00c9tat.", "!"]
    MARKS = "!#$%&*+,-./:;=?@_|~"

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(definition)
        self.marks = [t.content for t in self.full.get_added_tokens_decoder().values() if t.special]
        self.model = self.full.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.bytes = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.hasher = Hasher(fold_case=True)
        self.ends: dict[str, list[int]] = {"": []}
        whole = self._whole(self.PROBE)
        self.by_word = whole[0] == whole[1] + whole[2] and whole[1:] == self._words(self.PROBE[1:])
        self._forget()

    def _forget(self) -> None:
        """Known words: their hashes in order, and where the ids of each lie in one long array."""
        self.keys, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.starts = self.sizes = np.empty(0, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.full.encode_batch_fast(texts, add_special_tokens=False)]

    def _end(self, marks: str) -> list[int]:
        if marks not in self.ends:
            self.ends[marks] = self._whole([marks])[0]
        return self.ends[marks]

    def _words(self, words: list[str]) -> list[list[int]]:
        found: list = [None] * len(words)
        for i, word in enumerate(words):
            low = word.lower()
            core = low.rstrip(self.MARKS)
            if core.isalpha() and (core.isascii() or max(core) < "\u0300"):
                seen = core if core.isascii() else core.encode().decode("latin-1").translate(self.bytes)
                found[i] = [t.id for t in self.model.tokenize(seen)] + self._end(low[len(core):])
        other = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(other, self._whole([words[i] for i in other]), strict=True):
            found[i] = ids
        return found

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = self._words(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive texts, and the bounds of each text in them; null texts are empty.

        Arrow keeps the memory of columns read before, by earlier jobs too; it goes back to the system first.
        """
        pa.default_memory_pool().release_unused()
        whole = np.full(len(column), not self.by_word)
        for mark in self.marks if self.by_word else ():
            whole |= pc.match_substring(column, mark).fill_null(False).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(whole)) + 1).tolist(), len(column)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            yield from (self._texts if low < high and whole[low] else self._by_words)(column.slice(low, high - low))

    def _texts(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for low in range(0, len(column), 64):
            found = self._whole(column.slice(low, 64).fill_null("").to_pylist())
            yield np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([0, *map(len, found)])

    def _by_words(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in self.hasher.texts(column):
            word, keys = pd.factorize(part.hashes)
            first = np.empty(len(keys), np.int64)
            first[word[::-1]] = np.arange(len(word))[::-1]
            if len(self.keys) > CACHED_WORDS:
                self._forget()
            near = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
            new = np.flatnonzero(self.keys[near] != keys if len(self.keys) else np.ones(len(keys), bool))
            new = new[np.argsort(keys[new])]
            raw, at = part.data.tobytes(), first[new]
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(part.starts[at].tolist(), part.ends[at].tolist(), strict=True)])
            own = np.searchsorted(self.keys, keys)[word]
            sizes = self.sizes[own]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            yield self.ids[np.repeat(self.starts[own] - ends[:-1], sizes) + np.arange(ends[-1])], ends[part.bounds]


def worker_encoder(definition: Broadcast) -> WordEncoder:
    """This Python process's encoder, so that the tasks a worker runs one after another share the words they learn.

    It is kept with the worker's copy of the broadcast, which Spark drops at the first task that does not use it. Later jobs
    thus get the memory back.
    """
    if not hasattr(definition, "encoder"):
        definition.encoder = WordEncoder(definition.value)
    return definition.encoder


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Block starts and bytes of the packed ids."""
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    padded[:len(ids)] = ids
    blocks = padded.reshape(count, BLOCK)
    least = blocks.min(axis=1)
    blocks = blocks - least[:, None]
    common = np.partition(blocks, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.frexp(common.astype(np.float64))[1].astype(np.int64)
    high = blocks >> widths.astype(np.uint64)[:, None]
    row, column = np.nonzero(high)
    ends = np.searchsorted(row, np.arange(count + 1))
    packed: list[bytes] = [b""] * count
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        values = (blocks[chosen] & np.uint64((1 << int(width)) - 1)).reshape(len(chosen), 64, LANES)
        out = np.zeros((len(chosen), int(width) + 1, LANES), np.uint64)
        for j in range(64):
            word, shift = divmod(j * int(width), 64)
            out[:, word] |= values[:, j] << np.uint64(shift)
            if shift + width > 64:
                out[:, word + 1] |= values[:, j] >> np.uint64(64 - shift)
        for i, block in zip(chosen, out[:, :int(width)], strict=True):
            patch = slice(ends[i], ends[i + 1])
            head = np.array([(least[i], width, ends[i + 1] - ends[i])], HEADER)
            packed[i] = b"".join((head.tobytes(), np.ascontiguousarray(block).astype("<u8").tobytes(),
                                  column[patch].astype("<u2").tobytes(), high[i, column[patch]].astype("<u4").tobytes()))
    return np.cumsum([0, *map(len, packed)])[:-1], b"".join(packed)


def unpack(starts: np.ndarray, data: bytes, length: int) -> np.ndarray:
    """The ids that ``pack`` stored."""
    starts = np.asarray(starts, np.int64)
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(HEADER.itemsize)].copy().view(HEADER).reshape(-1)
    ids = np.zeros((len(starts), BLOCK), np.uint64)
    for width in np.unique(heads["width"]):
        chosen, width = np.flatnonzero(heads["width"] == width), int(width)
        at = starts[chosen, None] + HEADER.itemsize + np.arange(width * LANES * 8)
        words = raw[at].view("<u8").reshape(len(chosen), width, LANES) if width else None
        values, mask = np.zeros((len(chosen), 64, LANES), np.uint64), np.uint64((1 << width) - 1)
        for j in range(64 if width else 0):
            word, shift = divmod(j * width, 64)
            values[:, j] = words[:, word] >> np.uint64(shift)
            if shift + width > 64:
                values[:, j] |= words[:, word + 1] << np.uint64(64 - shift)
        ids[chosen] = (values & mask).reshape(len(chosen), BLOCK)
    for i in np.flatnonzero(heads["exceptions"]):
        n, width = int(heads["exceptions"][i]), int(heads["width"][i])
        at = int(starts[i]) + HEADER.itemsize + width * LANES * 8
        ids[i, np.frombuffer(data, "<u2", n, at)] |= np.frombuffer(data, "<u4", n, at + 2 * n).astype(np.uint64) << np.uint64(width)
    return (ids + heads["least"].astype(np.uint64)[:, None]).reshape(-1)[:length].astype("<u4")


def write_token_blocks(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), ``end_id`` after each, into block files under ``folder``.

    Shards follow ascending doc_id, and so do the documents inside each; each row of a file is a segment of whole
    documents. Null texts are empty and hold the end id alone; a null doc_id sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        encoder, shard = worker_encoder(shared), TaskContext.get().partitionId()
        before = segment = size = 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def close():
            """The documents held so far as one row; each text's end id follows its own ids."""
            nonlocal before, segment, size, held
            lengths = np.concatenate([np.diff(bounds) for _, _, bounds in held])
            tokens = np.insert(np.concatenate([ids for _, ids, _ in held]), np.cumsum(lengths), end_id)
            starts, data = pack(tokens)
            batch = pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "ids_before": pa.array([before], pa.int64()),
                "doc_ids": pa.array([[doc for docs, _, _ in held for doc in docs]], pa.list_(pa.int64())),
                "lengths": pa.array([lengths + 1], pa.list_(pa.int32())),
                "block_starts": pa.array([starts], pa.list_(pa.int32())), "data": pa.array([data], pa.binary())})
            before, segment, size, held = before + len(tokens), segment + 1, 0, []
            return batch

        for batch in batches:
            row = 0
            for ids, bounds in encoder.encode(batch.column(1)):
                held.append((batch.column(0).slice(row, len(bounds) - 1).to_pylist(), ids, bounds))
                row, size = row + len(bounds) - 1, size + len(ids)
                if size >= SEGMENT_IDS:
                    yield close()
        if held:
            yield close()

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA).write.parquet(folder))


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each stored document, decoded from the block files.

    start counts the ids of all documents before it. Only one total per shard passes through Spark's driver.
    """
    stored = spark.read.schema(SCHEMA).parquet(folder)
    total = F.max(F.col("ids_before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    shards = stored.groupBy("shard").agg(total.alias("ids")).orderBy("shard").collect()
    first = dict(zip([s["shard"] for s in shards], np.cumsum([0, *(s["ids"] for s in shards)])[:-1].tolist(), strict=True))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                raw = memoryview(unpack(row["block_starts"], row["data"], int(ends[-1])).tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(first[row["shard"]] + row["ids_before"] + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)], pa.int64())})

    return stored.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, n_tokens), an end id counted with each text; null texts are empty."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches):
        encoder = worker_encoder(shared)
        for batch in batches:
            sizes = [np.diff(bounds) + 1 for _, bounds in encoder.encode(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_tokens": pa.array(np.concatenate([*sizes, np.empty(0, np.int64)]))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to block files, read them back, and report where each lies and its checksum."""
    folder = new_work_dir(spark, "token-blocks")
    write_token_blocks(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, read_definition(default_vocabulary()), end_id=1)
    return read_token_blocks(spark, folder)
