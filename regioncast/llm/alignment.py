"""Aligns the tokens that two tokenizers give the same texts, and counts which of their tokens end together.

Both tokenizers cut a text into consecutive byte ranges. Merging the two rising lists of range ends shows where both cut:
there a group of tokens closes on either side. The merge follows merge-path partitioning: binary searches along evenly
spaced diagonals of the merge grid cut it into independent pieces of equal work, whatever the texts' lengths. A
piece reports the ends it finds on both sides, and groups that span pieces are stitched from those reports.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.session import cut_lineage, new_work_dir

SLICE_BYTES = 1 << 19
PIECE_ENDS = 1 << 16
BLOCK_PAIRS = 1 << 21
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a_ids array<int>, b_ids array<int>"


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_tokenizers() -> tuple[bytes, bytes]:
    """The byte-level definition and the piece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return read_bytes(os.path.join(folder, "byte_bpe_50k.json")), read_bytes(os.path.join(folder, "piece_bpe_32k.model"))


class BytePieces:
    """A byte-level BPE definition; its special tokens are ordinary text."""

    def __init__(self, definition: bytes):
        import tiktoken

        model = json.loads(definition)["model"]
        vocabulary, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if any(vocabulary["".join(m)] != 256 + i for i, m in enumerate(merges)):
            raise ValueError("the ids of a byte-level vocabulary must follow the order of its merges")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        raw = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(raw[c] for c in token): i for token, i in vocabulary.items() if i < 256 + len(merges)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class WordPieces:
    """A sentence-piece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def cut_merge(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``work`` ends begin in the merge of two rising arrays, and its end: positions in ``a`` and in ``b``.

    One binary search for each diagonal, all at once; of equal ends that of ``a`` comes first.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        later = a[middle] <= b[diagonals[open_] - middle - 1]
        low[open_] = np.where(later, middle + 1, low[open_])
        high[open_] = np.where(later, high[open_], middle)
    return low, diagonals - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of the ends that both hold, found piece by piece.

    A piece also sees the last end of ``a`` before it, as its equal in ``b`` may have fallen on this side of the cut.
    """
    at_a, at_b = cut_merge(a, b, work)
    found = [(np.empty(0, np.int64),) * 2]
    for a0, a1, b0, b1 in zip(np.maximum(at_a[:-1] - 1, 0), at_a[1:], at_b[:-1], at_b[1:], strict=True):
        near = np.searchsorted(a[a0:a1], b[b0:b1])
        same = np.flatnonzero(a[np.minimum(a0 + near, len(a) - 1)] == b[b0:b1]) if len(a) else near[:0]
        found.append((a0 + near[same], b0 + same))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _decimal(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all numbers below ``size``, padded with zero bytes, and how many there are."""
    text = np.arange(size).astype(f"S{len(str(size)) + 1}")
    table = text.view(np.uint8).reshape(size, -1)
    return table, np.count_nonzero(table, axis=1)


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, digits) -> tuple[np.ndarray, np.ndarray]:
    """The groups ``a1,a2|b1;a3|b2;`` as bytes, and the length of each group; a_last and b_last close the groups."""
    table, sizes = digits
    a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    ids, marks = np.empty(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    ids[np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a_ids
    ids[np.arange(len(b_ids)) + np.repeat(a_last + 1, b_sizes)] = b_ids
    marks[a_last + b_last + 1 - b_sizes], marks[a_last + b_last + 1] = ord("|"), ord(";")
    cells = table[ids]
    cells[np.arange(len(ids)), sizes[ids]] = marks
    lengths = np.add.reduceat(sizes[ids] + 1, a_last + b_last + 2 - a_sizes - b_sizes) if len(a_last) else np.empty(0, np.int64)
    return cells[cells != 0], lengths


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, one: bytes, two: bytes):
        self.one, self.two = BytePieces(one), WordPieces(two)
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, t.tokens), np.int64) for t in (self.one, self.two))
        self.digits = _decimal(max(len(self.a_sizes), len(self.b_sizes)))

    def _ids(self, texts: list[str]):
        """Ids of both sides with the bounds of each text; texts that either side does not give back have none."""
        sides = []
        wanted = [b" " + text.encode() for text in texts]
        encoded = [side.encode(texts) for side in (self.one, self.two)]
        right = [bool(text) and all(b"".join(map(side.tokens.__getitem__, ids[i])) == wanted[i]
                                    for side, ids in zip((self.one, self.two), encoded, strict=True)) for i, text in enumerate(texts)]
        for ids in encoded:
            kept = [own if ok else [] for own, ok in zip(ids, right, strict=True)]
            sides += [np.array([i for own in kept for i in own], np.int64), np.cumsum([0, *map(len, kept)])]
        return sides

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Per text: token counts, groups, their digest, and the ids of the linked pairs."""
        a_ids, a_bounds, b_ids, b_bounds = self._ids(texts)
        a_last, b_last = common_ends(np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]))
        groups = np.searchsorted(a_last, a_bounds)
        written, lengths = group_texts(a_ids, b_ids, a_last, b_last, self.digits)
        ends, raw = np.concatenate([[0], np.cumsum(lengths)])[groups], memoryview(written.tobytes())
        digests = [hashlib.sha256(raw[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        links = [pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(ids, pa.int32())) for ids in (a_ids[a_last], b_ids[b_last])]
        return {"n_a": np.diff(a_bounds), "n_b": np.diff(b_bounds), "n_groups": np.diff(groups), "groups_sha256": digests,
                "a_ids": links[0], "b_ids": links[1]}


def _slices(column: pa.Array):
    """Bounds of consecutive rows that hold about SLICE_BYTES of text; a longer text is a slice of its own."""
    sizes = np.cumsum(np.concatenate([[0], pc.binary_length(column).fill_null(0).to_numpy()]))
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(sizes, sizes[row] + SLICE_BYTES, side="right")) - 1)
        yield row, stop
        row = stop


def align_tokens(docs: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its token counts, groups, digest of the groups and linked token ids.

    ``a_ids`` and ``b_ids`` hold, in order, the tokens that close each group. Null and empty texts, and texts whose tokens do
    not join to a space and the text, have no tokens and an empty digest. Rows with repeated ids stay apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align(batches):
        aligner = Aligner(*shared.value)
        for batch in batches:
            for low, high in _slices(batch.column(1)):
                part = batch.slice(low, high - low)
                found = aligner.align([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0)} | {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in found.items()})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a_id, b_id, links, best) of all linked id pairs; best: no pair of the same b_id has more links. Ties are all best."""
    def count(batches):
        for batch in batches:
            codes, n = np.unique(_flat(batch.column(0)) << 32 | _flat(batch.column(1)), return_counts=True)
            yield pa.RecordBatch.from_pydict({"a_id": pa.array(codes >> 32, pa.int32()), "b_id": pa.array(codes & 0xFFFFFFFF, pa.int32()), "links": pa.array(n)})

    pairs = cut_lineage(aligned.select("a_ids", "b_ids").mapInArrow(count, "a_id int, b_id int, links long")
                        .groupBy("a_id", "b_id").agg(F.sum("links").alias("links")))
    most = pairs.groupBy("b_id").agg(F.max("links").alias("most"))
    return pairs.join(most, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, pairs: DataFrame, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``aligned`` with n_best, its links whose pair is best, and count_sum, the links of its pairs summed over its links.

    Pairs are looked up in blocks of about ``block_pairs``, one pass over the documents for each, so that no task ever holds more.
    """
    spark = aligned.sparkSession
    pairs = cut_lineage(pairs)
    blocks = max(1, -(-pairs.count() // block_pairs))
    rows = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    schema = rows.schema

    def adder(shared):
        def add(batches):
            codes, links, best = shared.value
            for batch in batches:
                own = _flat(batch.column("a_ids")) << 32 | _flat(batch.column("b_ids"))
                at = np.minimum(np.searchsorted(codes, own), max(len(codes) - 1, 0))
                hit = codes[at] == own if len(codes) else np.zeros(len(own), bool)
                bounds = np.concatenate([[0], np.cumsum(batch.column("a_ids").value_lengths().to_numpy(zero_copy_only=False))])
                for name, values in (("n_best", best), ("count_sum", links)):
                    total = np.concatenate([[0], np.cumsum(np.where(hit, values[at], 0) if len(codes) else own)])[bounds]
                    batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(batch.column(name).to_numpy() + np.diff(total)))
                yield batch
        return add

    for block in range(blocks):
        if block:
            folder = new_work_dir(spark, "scored-links")
            rows.write.parquet(folder)
            rows = spark.read.parquet(folder)
        own = pairs.where(F.pmod(F.xxhash64("a_id", "b_id"), F.lit(blocks)) == block)
        found = own.select((F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("code"), "links", F.col("best").cast("long")).toArrow()
        order = np.argsort(found["code"].to_numpy())
        rows = rows.mapInArrow(adder(spark.sparkContext.broadcast(tuple(c.to_numpy()[order] for c in found.columns))), schema)
    return rows


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both tokenizers on every document; each document's groups, links and how common its links are in the corpus."""
    folder = new_work_dir(spark, "aligned-tokens")
    align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizers()).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    return score_links(aligned, pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
