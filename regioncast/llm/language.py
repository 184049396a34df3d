"""Names the language of texts with unigram models over word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut into pieces in many
ways; its probability is the sum over all of them, which a forward pass over its characters gives. Expectation
maximisation fits the pieces from labelled texts.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm.words import Hasher

TRAINING_TEXTS = 400
WORD_CHARS = 24
ROUNDS = 3
CHUNK_WORDS = 4000
LONG_WORDS = 500
BLOCK_CHARS = 64
RESCALED = 16
SLOT_BITS = 20
STEP = 0x9E3779B97F4A7C15
UNKNOWN = "und"


def default_pieces() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[str]:
    """Lower-case pieces of the vocabulary, without control and byte pieces; a word begins with a low line mark."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return sorted({model.id_to_piece(i).lower() for i in ids})


class Lattice:
    """All segmentations of words into the pieces; characters outside the vocabulary count as one unknown piece."""

    def __init__(self, pieces: list[str]):
        self.longest_piece = max(map(len, pieces), default=1)
        keys = np.array([self._keys(self._codes([p], len(p)))[0, len(p) - 1, 0] for p in pieces], np.uint64)
        slots = self._slots(keys)
        self.order = np.argsort(slots, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        self.unknown = len(pieces)
        used, first, sharing = np.unique(slots[self.order], return_index=True, return_counts=True)
        self.longest = int(sharing.max(initial=0))
        self.first = np.full(1 << SLOT_BITS, -1, np.int32)
        self.first[used] = first

    @staticmethod
    def _codes(words: list[str], size: int) -> np.ndarray:
        """Characters by place and word."""
        return np.ascontiguousarray(np.array(words, f"<U{size}").view(np.uint32).reshape(len(words), size).T)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, length - 1, word]; 0 where the word ends before."""
        size, count = codes.shape
        longest = min(size, self.longest_piece)
        keys, own = np.zeros((size, longest, count), np.uint64), np.zeros((size, count), np.uint64)
        for length in range(longest):
            own = (own[:size - length] + codes[length:] + np.uint64(1)) * np.uint64(STEP)
            own ^= own >> np.uint64(29)
            keys[:size - length, length] = own
        return keys

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int32)

    def pieces(self, words: list[str], size: int) -> np.ndarray:
        """Piece id at [start, length - 1, word], or -1; pieces that share a slot lie next to each other."""
        keys = self._keys(self._codes(words, size))
        found = np.full(keys.shape, -1, np.int32)
        first = self.first[self._slots(keys).ravel()]
        maybe = np.flatnonzero(first >= 0)
        wanted, first = keys.ravel()[maybe], first[maybe]
        for step in range(self.longest):
            at = np.minimum(first + step, len(self.keys) - 1)
            hit = np.flatnonzero(self.keys[at] == wanted)
            found.ravel()[maybe[hit]] = self.order[at[hit]]
        found[:, 0] = np.where(found[:, 0] < 0, self.unknown, found[:, 0])
        return found

    @staticmethod
    def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Summed probability of each prefix, [characters, word, language]."""
        size, longest, count = found.shape
        total = np.zeros((size + 1, count, chances.shape[1]))
        total[0] = 1
        for end in range(1, size + 1):
            for length in range(1, min(end, longest) + 1):
                own = found[end - length, length - 1]
                hit = np.flatnonzero(own >= 0)
                total[end][hit] += total[end - length][hit] * chances[own[hit]]
        return total

    def log_sums(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Log probability of words of any length, summed over all their segmentations, [word, language].

        Characters are read in blocks. ``ahead`` holds the summed probabilities of the places that a piece from here can reach; they are
        rescaled on the way, so that they stay within range.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes, words = sizes[order], [words[i] for i in order]
        chances = np.vstack([chances, np.zeros(chances.shape[1])])
        ahead = np.zeros((self.longest_piece + 1, len(words), chances.shape[1]))
        ahead[0] = 1
        scale, out = np.zeros(ahead.shape[1:]), np.empty(ahead.shape[1:])
        for place in range(int(sizes.max(initial=0))):
            step = place % BLOCK_CHARS
            if step == 0:
                parts = [w[place:place + BLOCK_CHARS + self.longest_piece - 1] for w in words[:ahead.shape[1]]]
                found = self.pieces(parts, len(parts[0]))
            here = found[step, :, :ahead.shape[1]]
            reached = ahead[0] * chances[here]
            ahead = np.concatenate([ahead[1:], np.zeros_like(ahead[:1])])
            ahead[:len(here)] += reached
            if place % RESCALED == 0:
                scale += np.log(ahead[0])
                ahead /= ahead[0].copy()
            going = int(np.searchsorted(-sizes, -(place + 1)))
            if going < ahead.shape[1]:
                out[order[going:ahead.shape[1]]] = np.log(ahead[0, going:]) + scale[going:]
                ahead, scale = ahead[:, :going], scale[:going]
        return out


def by_length(words: list[str]):
    """(positions, words, length) of words of equal length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for low in range(0, len(rows), CHUNK_WORDS):
            part = rows[low:low + CHUNK_WORDS]
            yield part, [words[i] for i in part], int(size)


def split_long(word: str) -> list[str]:
    """A word in runs of WORD_CHARS characters."""
    return [word[i:i + WORD_CHARS] for i in range(0, len(word), WORD_CHARS)]


def fit_pieces(lattice: Lattice, counts: pd.DataFrame, languages: list[str]) -> np.ndarray:
    """Piece probabilities [piece, language] from word counts (lang, word, n); long words teach in runs of WORD_CHARS characters."""
    counts = counts.assign(word=("▁" + counts["word"]).map(split_long)).explode("word").groupby(["lang", "word"], as_index=False)["n"].sum()
    kinds = lattice.unknown + 1
    chances = np.full((kinds, len(languages)), 1 / kinds)
    for _ in range(ROUNDS):
        expected = np.full(chances.shape, 0.01)
        for j, language in enumerate(languages):
            own = counts[counts["lang"] == language]
            weights, one = own["n"].to_numpy(float), chances[:, j:j + 1]
            for rows, words, size in by_length(own["word"].tolist()):
                found = lattice.pieces(words, size)
                ahead = lattice.forward(found, one)[:, :, 0]
                behind = np.zeros((size + 1, len(words)))
                behind[size] = 1
                for start in range(size - 1, -1, -1):
                    for length in range(1, min(size - start, found.shape[1]) + 1):
                        piece = found[start, length - 1]
                        hit = np.flatnonzero(piece >= 0)
                        part = one[piece[hit], 0] * behind[start + length][hit]
                        behind[start][hit] += part
                        np.add.at(expected[:, j], piece[hit], weights[rows[hit]] * ahead[start][hit] * part / ahead[size][hit])
        chances = expected / expected.sum(axis=0)
    return chances


def identify_languages(docs: DataFrame, examples: DataFrame, pieces: list[str], training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``docs`` (text and others) with the columns lang_pred and score; all its rows and columns stay.

    ``examples`` (text, lang) teach the languages: about ``training_texts`` of each, chosen by the hash of the text; null
    labels and texts teach nothing. score is the probability of the language named, given the whole text. A text without a letter, an
    empty or a null one is ``und`` with score 0, and so is every text if nothing is labelled.
    """
    spark = docs.sparkSession
    labelled = examples.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    lattice, chances = Lattice(pieces), None
    if languages:
        quota = F.lit(0.0)
        for language, size in sizes.items():
            quota = F.when(F.col("lang") == language, min(1.0, training_texts / size)).otherwise(quota)
        chosen = labelled.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 20)) < quota * (1 << 20))
        words = (chosen.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word <> ''")
                 .groupBy("lang", "word").agg(F.count("*").alias("n")))
        chances = fit_pieces(lattice, words.toPandas(), languages)
    prior = np.log([sizes[k] / sum(sizes.values()) for k in languages])
    model = spark.sparkContext.broadcast((lattice, chances))

    def score(column: pa.Array) -> pa.Array:
        reader, table = model.value
        names, scores = [], []
        for part in Hasher(fold_case=True).texts(column):
            word, keys = pd.factorize(part.hashes)
            first = np.empty(len(keys), np.int64)
            first[word[::-1]] = np.arange(len(word))[::-1]
            raw = part.data.tobytes()
            texts = [raw[a:b].decode().lower() for a, b in zip(part.starts[first].tolist(), part.ends[first].tolist(), strict=True)]
            letters = np.fromiter((w.isalpha() or any(map(str.isalpha, w)) for w in texts), bool, len(texts))
            logs = np.zeros((len(texts), len(languages)))
            if languages:
                marked = ["▁" + w for w in texts]
                long = np.fromiter((len(w) > WORD_CHARS for w in marked), bool, len(marked))
                short = np.flatnonzero(~long)
                for rows, words, size in by_length([marked[i] for i in short]):
                    logs[short[rows]] = np.log(reader.forward(reader.pieces(words, size), table)[size])
                long = sorted(np.flatnonzero(long), key=lambda i: len(marked[i]))
                for low in range(0, len(long), LONG_WORDS):
                    rows = long[low:low + LONG_WORDS]
                    logs[rows] = reader.log_sums([marked[i] for i in rows], table)
            sums = np.concatenate([np.zeros((1, len(languages))), np.cumsum(logs[word], axis=0)])
            any_letter = np.concatenate([[0], np.cumsum(letters[word])])
            each = sums[part.bounds[1:]] - sums[part.bounds[:-1]] + prior
            spoken = any_letter[part.bounds[1:]] > any_letter[part.bounds[:-1]]
            for row, known in zip(each, spoken, strict=True):
                best = int(np.argmax(row)) if known and languages else -1
                names.append(languages[best] if best >= 0 else UNKNOWN)
                scores.append(float(1 / np.exp(row - row[best]).sum()) if best >= 0 else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Spark copies a deterministic function into every filter on its result, which would score each text again.
    found = F.arrow_udf(score, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn("_found", found("text")).select(*docs.columns, "_found.lang_pred", "_found.score")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    third = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~third()), read_pieces(default_pieces()))
    return found.select("doc_id", third().alias("held_out"), "lang_pred", "score")
