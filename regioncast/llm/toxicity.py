"""Scores texts for toxicity after undoing disguised spelling.

A disguised word is read as the output of a noisy channel: digits and signs stand for letters, letters are repeated, and marks or
spaces part them. All readings of such a stretch form a lattice of characters. A Viterbi search finds the likeliest one under
a character trigram model, which counts the letters of the whole corpus. The restored text is then scored by a lexicon
of words and word beginnings, learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_CHARS = 1 << 20
TRAINING_TEXTS = 20_000
#: The letters that digits and signs may stand for. The second group counts only between letters: elsewhere it is punctuation.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s"}
INNER_READINGS = {"!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
#: What it costs, in nats, to read a sign as a letter, to take it for a mark, to drop a repeated letter, to close a gap, to keep it.
READ, MARK, DROP, CLOSE, KEEP = 1.0, 8.0, 3.0, 0.5, 2.0
#: Letters that the trigram model tells apart: word ends come first, all other letters last.
ALPHABET = " abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
BITS = 6
SHORTEST, LONGEST = 3, 12
STEP = 0x9E3779B97F4A7C15
LEAST_TEXTS, CLEAN_WEIGHT = 3, 3


def _table(of, default: bool = True, size: int = 0x3000) -> np.ndarray:
    """A property of all characters; those from ``size`` on have the last entry."""
    return np.fromiter([*(of(chr(i)) for i in range(size)), default], np.int64)


class Characters:
    """Properties of characters, by code."""

    def __init__(self):
        self.space = _table(str.isspace, False).astype(bool)
        self.letter = _table(str.isalpha).astype(bool)
        self.edge = _table(READINGS.__contains__, False).astype(bool)
        self.inner = _table((READINGS | INNER_READINGS).__contains__, False).astype(bool)
        other = len(ALPHABET)
        self.symbol = _table(lambda c: ALPHABET.index(c) if c in ALPHABET else other * c.isalpha(), other)

    def of(self, table: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return table[np.minimum(codes, len(table) - 1)]


def lower_slices(column: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Lower-case texts joined by line feeds, and where each begins; a slice holds whole texts. Null texts are empty."""
    sizes = np.cumsum(np.concatenate([[0], pc.utf8_length(column).fill_null(0).to_numpy()]))
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(sizes, sizes[row] + SLICE_CHARS, side="right")) - 1)
        texts = [(t or "").lower() for t in column.slice(row, stop - row).to_pylist()]
        yield "\n".join([*texts, ""]), np.cumsum([0, *(len(t) + 1 for t in texts)])
        row = stop


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def letter_counts(docs: DataFrame) -> DataFrame:
    """(gram, n): how often each run of three letters or word ends occurs in all texts of ``docs``; at most 2**18 rows."""
    def count(batches):
        characters, total = Characters(), np.zeros(1 << 3 * BITS, np.int64)
        for batch in batches:
            for text, _ in lower_slices(batch.column(0)):
                own = characters.of(characters.symbol, codes_of(" " + text))
                own = own[np.concatenate([[True], (own[1:] > 0) | (own[:-1] > 0)])]
                total += np.bincount(own[:-2] << 2 * BITS | own[1:-1] << BITS | own[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def letter_model(counts: pd.DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, at [first, second, letter], mixed with those of shorter contexts."""
    size = 1 << BITS
    n = np.zeros(size ** 3)
    n[counts["gram"].to_numpy(np.int64)] = counts["n"]
    n = n.reshape(size, size, size)
    shares = [(m + 1e-3) / (m + 1e-3).sum(axis=-1, keepdims=True) for m in (n, n.sum(axis=0), n.sum(axis=(0, 1)))]
    return np.log(0.8 * shares[0] + 0.15 * shares[1] + 0.05 * shares[2])


class Restorer:
    """Finds disguised stretches of text and puts their likeliest reading in their place."""

    def __init__(self, model: np.ndarray):
        self.characters = Characters()
        self.chances = model.ravel().tolist()
        self.known: dict[str, str] = {}

    def choices(self, typed: str, before: str) -> list[tuple[str, float]]:
        """What a typed character may stand for, with costs: a letter, a word end or nothing."""
        if typed.isalpha():
            return [(typed, 0.0), ("", DROP)] if typed == before else [(typed, 0.0)]
        letters = (READINGS | INNER_READINGS).get(typed, "")
        if letters:
            return [*((letter, READ) for letter in letters), (" ", MARK), *([("", DROP)] if typed == before else [])]
        return [("", CLOSE), (" ", KEEP)]

    def read(self, typed: str) -> str:
        """The likeliest reading of a stretch; of equally likely ones the first."""
        symbols, mask = self.characters.symbol, (1 << 2 * BITS) - 1
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for before, own in zip(["", *typed], [*typed, None], strict=True):
            choices = [(" ", 0.0)] if own is None else self.choices(own, before)
            after: dict[int, tuple[float, tuple | None]] = {}
            for context, (score, path) in paths.items():
                for letter, cost in choices:
                    if letter == "" or (letter == " " and context & 63 == 0):
                        state, total, then = context, score - cost, path
                    else:
                        gram = context << BITS | int(symbols[min(ord(letter), len(symbols) - 1)])
                        state, total, then = gram & mask, score - cost + self.chances[gram], (path, letter)
                    if state not in after or total > after[state][0]:
                        after[state] = total, then
            paths = after
        path, letters = max(paths.values(), key=lambda found: found[0])[1], []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def stretches(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches that may be disguised.

        These are words with signs for letters, with a letter three times in a row or with marks between all letters, and runs of
        at least three single characters. A sign three times in a row is decoration.
        """
        of, table = self.characters.of, self.characters
        gap = np.concatenate([[True], of(table.space, codes), [True]])
        starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        letter = of(table.letter, codes)
        so_far = np.concatenate([[0], np.cumsum(letter)])
        letters = so_far[ends] - so_far[starts]
        same = np.flatnonzero((codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2]))
        triple = np.zeros(len(codes), bool)
        for shift in range(3):
            triple[same + shift] = True
        odd = np.zeros(len(starts), bool)
        odd[np.searchsorted(starts, same[letter[same]], side="right") - 1] = True
        signs = np.flatnonzero(of(table.inner, codes) & ~triple)
        word = np.searchsorted(starts, signs, side="right") - 1
        between = (so_far[signs] > so_far[starts[word]]) & (so_far[ends[word]] > so_far[signs])
        odd[word[between | of(table.edge, codes[signs])]] = True
        runs = np.concatenate([[0], np.cumsum(letter & ~np.concatenate([[False], letter[:-1]]))])
        parted = (letters >= 3) & (runs[ends] - runs[starts] >= letters) & (ends - starts >= 2 * letters - 1)
        chosen = np.flatnonzero(((letters >= 2) & odd) | parted)

        single = (ends - starts == 1) & (letter[starts] | of(table.inner, codes[starts])) if len(starts) else odd
        text = np.searchsorted(bounds, starts, side="right")
        joined = single[1:] & single[:-1] & (text[1:] == text[:-1]) if len(starts) else odd
        step = np.diff(np.concatenate([[0], joined, [0]]).astype(np.int8))
        first, last = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        long = last - first >= 2
        begin, end = np.concatenate([starts[chosen], starts[first[long]]]), np.concatenate([ends[chosen], ends[last[long]]])
        order = np.argsort(begin)
        return begin[order], end[order]

    def restore(self, text: str, bounds: np.ndarray) -> tuple[str, np.ndarray]:
        """``text`` with all disguised stretches read, and where each of its texts then begins."""
        begin, end = self.stretches(codes_of(text), bounds)
        if len(self.known) > 1 << 18:
            self.known.clear()
        parts, at, grown = [], 0, [0]
        for low, high in zip(begin.tolist(), end.tolist(), strict=True):
            typed = text[low:high]
            if (read := self.known.get(typed)) is None:
                read = self.known[typed] = self.read(typed)
            parts += [text[at:low], read]
            at = high
            grown.append(len(read) - len(typed))
        return "".join([*parts, text[at:]]), bounds + np.cumsum(grown)[np.searchsorted(begin, bounds)]


def restore_texts(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with the column ``restored``: the text in small letters, disguised words read; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def restore(column: pa.Array) -> pa.Array:
        restorer, found = Restorer(shared.value), []
        for text, bounds in lower_slices(column):
            text, bounds = restorer.restore(text, bounds)
            found += [text[a:b - 1] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return pc.if_else(column.is_valid(), pa.array(found, pa.string()), None)

    return docs.withColumn("restored", F.arrow_udf(restore, "string")("text"))


def beginnings(characters: Characters, text: str, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the beginnings of SHORTEST to LONGEST letters of all words, and of all words themselves."""
    codes = codes_of(text)
    letter = np.concatenate([[False], characters.of(characters.letter, codes), [False]])
    starts, ends = np.flatnonzero(~letter[:-1] & letter[1:]), np.flatnonzero(letter[:-1] & ~letter[1:])
    owner, keys = np.searchsorted(bounds, starts, side="right") - 1, np.zeros(len(starts), np.uint64)
    owners, found = [owner[:0]], [keys[:0]]

    def after(keys, codes):
        keys = (keys + codes + np.uint64(1)) * np.uint64(STEP)
        return keys ^ (keys >> np.uint64(29))

    for length in range(LONGEST + 1):
        whole = ends - starts == length
        if length >= SHORTEST:
            owners += [owner, owner[whole]]
            found += [keys, after(keys[whole], np.uint64(0))]
        starts, ends, owner, keys = starts[~whole], ends[~whole], owner[~whole], keys[~whole]
        keys = after(keys, codes[starts + length].astype(np.uint64))
    return np.concatenate(owners), np.concatenate(found).view(np.int64)


def _distinct(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])])[:len(keys)]
    return owner[new], keys[new]


def choose_lexicon(toxic: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Beginnings that tell toxic texts, chosen one by one: (gram, chance).

    ``toxic`` (text, gram) tells which toxic texts hold which candidates; ``counts`` (gram, toxic, clean) in how many texts of either
    kind they occur. A text counts half as much after each choice that it holds, and clean texts count CLEAN_WEIGHT times against a
    choice. Of equally good ones the rarest, then the lowest hash wins. chance is the share of toxic texts among those that hold it.
    """
    counts = counts.sort_values(["toxic", "gram"]).reset_index(drop=True)
    gram = pd.Series(counts.index, counts["gram"]).reindex(toxic["gram"]).to_numpy()
    order = np.argsort(gram, kind="stable")
    gram, text = gram[order], pd.factorize(toxic["text"])[0][order]
    first, weights, chosen = np.searchsorted(gram, np.arange(len(counts) + 1)), np.ones(len(gram)), []
    gain = (counts["toxic"] - CLEAN_WEIGHT * counts["clean"]).to_numpy(float)
    while len(gain) and gain[best := int(np.argmax(gain))] >= LEAST_TEXTS:
        chosen.append(best)
        held = np.isin(text, text[first[best]:first[best + 1]])
        weights[held] /= 2
        gain -= np.bincount(gram[held], weights[held], len(counts))
        gain[best] = 0
    kept = counts.iloc[chosen]
    return pd.DataFrame({"gram": kept["gram"], "chance": (kept["toxic"] + 0.5) / (kept["toxic"] + kept["clean"] + 1)}).sort_values("gram")


def learn_lexicon(examples: DataFrame, model: np.ndarray, training_texts: int = TRAINING_TEXTS) -> tuple[pd.DataFrame, float]:
    """The lexicon and the share of toxic texts, learned from ``examples`` (text, toxic: 1 or 0).

    About ``training_texts`` distinct texts teach, chosen by the hash of the text. Null texts and labels teach nothing.
    """
    labelled = examples.where("text is not null and toxic is not null")
    keep = min(1.0, training_texts / max(labelled.count(), 1))
    shared = examples.sparkSession.sparkContext.broadcast(model)
    key = F.xxhash64("text")
    sample = (labelled.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 20)) < keep * (1 << 20))
              .select(key.alias("text_key"), F.col("toxic").cast("long").alias("toxic"), "text").dropDuplicates(["text_key"]))

    def grams(batch, restorer):
        for text, bounds in lower_slices(batch.column("text")):
            yield len(bounds) - 1, *_distinct(*beginnings(restorer.characters, *restorer.restore(text, bounds)))

    def count(batches):
        restorer = Restorer(shared.value)
        for batch in batches:
            labels, row = batch.column("toxic").to_numpy(), 0
            for texts, owner, keys in grams(batch, restorer):
                toxic = labels[row:row + texts][owner]
                gram, n = np.unique(keys, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"gram": pa.array(gram), "toxic": pa.array(np.bincount(n, toxic, len(gram)).astype(np.int64)),
                                                  "clean": pa.array(np.bincount(n, 1 - toxic, len(gram)).astype(np.int64))})
                row += texts

    counts = (sample.mapInArrow(count, "gram long, toxic long, clean long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") - CLEAN_WEIGHT * F.col("clean") >= LEAST_TEXTS)).toPandas()
    candidates = examples.sparkSession.sparkContext.broadcast(np.sort(counts["gram"].to_numpy(np.int64)))

    def pairs(batches):
        restorer = Restorer(shared.value)
        for batch in batches:
            names, row = batch.column("text_key").to_numpy(), 0
            for texts, owner, keys in grams(batch, restorer):
                held = np.isin(keys, candidates.value)
                yield pa.RecordBatch.from_pydict({"text": pa.array(names[row:row + texts][owner[held]]), "gram": pa.array(keys[held])})
                row += texts

    toxic = sample.where("toxic = 1").mapInArrow(pairs, "text long, gram long").toPandas()
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    return choose_lexicon(toxic, counts), float(share)


def score_toxicity(docs: DataFrame, examples: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``docs`` (text and others) with the column ``toxicity``, from 0 to 1; all its rows and columns stay.

    The letters of all texts of ``docs`` teach the trigram model; ``examples`` (text, toxic) teach the lexicon. The score takes the
    entries that a text holds as independent signs. Null and empty texts hold none and get the lowest score.
    """
    spark = docs.sparkSession
    model = letter_model(letter_counts(docs).toPandas())
    lexicon, share = learn_lexicon(examples, model, training_texts)
    shared = spark.sparkContext.broadcast((model, lexicon["gram"].to_numpy(np.int64), np.log1p(-lexicon["chance"].to_numpy(float))))
    floor = min(share, 0.5) / 10

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, grams, clean = shared.value
        restorer = Restorer(model)
        for column in batches:
            scores = [np.empty(0)]
            for text, bounds in lower_slices(column):
                owner, keys = beginnings(restorer.characters, *restorer.restore(text, bounds))
                at = np.minimum(np.searchsorted(grams, keys), max(len(grams) - 1, 0))
                hit = np.flatnonzero(grams[at] == keys) if len(grams) else at[:0]
                owner, at = _distinct(owner[hit], at[hit])
                logs = np.bincount(owner, clean[at], len(bounds) - 1) if len(at) else np.zeros(len(bounds) - 1)
                scores.append(1 - (1 - floor) * np.exp(logs))
            yield pa.array(np.concatenate(scores))

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    examples = docs.where(~held_out).join(labels, "doc_id").select("text", "toxic")
    found = score_toxicity(docs.select("doc_id", "text"), examples)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
