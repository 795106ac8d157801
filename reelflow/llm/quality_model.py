"""Quality classifier: a factorisation machine over hashed words, text structure and metadata.

A document's features are its distinct words, hashed to a fixed number of weights, and a few figures on its structure.
Beside a weight, each feature has a short vector; the inner product of two features' vectors weighs their meeting
in one document. Half the difference between the square of the vectors' sum and the sum of their squares is the sum over all
pairs, so a score takes time in proportion to the text.

The model is fitted in one task to a bounded sample of labelled documents and has a fixed size. Every document is then
scored from its whole text, read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.common import lookup_side, read_table, stored
from reelflow.llm.prob_minhash import mix
from reelflow.session import ship_by_value

ship_by_value(__name__)

# The most labelled documents a model is fitted to, those with the smallest hashed keys.
SAMPLE_ROWS = 10_000
HASH_BITS, FACTORS = 16, 8
GOOD_SCORE = 0.7
# Bytes of text whose words are found at once; a word across two such pieces of a longer text counts as two.
PIECE_BYTES = 4_000_000
EPOCHS, BATCH_ROWS, RATE, DECAY = 6, 64, 0.1, 1e-5

LETTERS, CAPITALS, DIGITS, SYMBOLS, MARKS, LINES = range(6)
STRUCTURE = ["bytes", "letters", "capitals", "digits", "symbols", "marks", "word_length", "line_breaks", "distinct_words",
             "vocabulary", "commonest_word"]


def byte_classes() -> np.ndarray:
    """For each class of character, which bytes belong to it; all bytes beyond ASCII count as letters."""
    held = np.zeros((6, 256), np.uint8)
    for kind, text in [(LETTERS, ascii_letters), (CAPITALS, ascii_uppercase), (DIGITS, digits), (SYMBOLS, "#*$%&|<>@^~_=+{}[]\\/"), (MARKS, ".,;:!?'\"()-"), (LINES, "\n")]:
        held[kind, list(text.encode())] = 1
    held[LETTERS, 128:] = 1
    return held


CLASSES = byte_classes()
IN_WORD = (CLASSES[LETTERS] | CLASSES[DIGITS]).astype(bool)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


class Features(NamedTuple):
    """Feature values of documents 0 .. n - 1, in order of ``owner``."""
    owner: np.ndarray
    index: np.ndarray
    value: np.ndarray


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every word: letters and digits in a row, capitals or not.

    A word's hash is a polynomial in its bytes, taken as the difference of two running sums.
    """
    inside = IN_WORD[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    power = np.full(len(data) + 1, BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LOWER[data] * power[:-1], dtype=np.uint64)])
    # Multiplying by the power that is left over gives equal words the same factor wherever they start.
    return starts, mix((sums[ends] - sums[starts]) * power[len(data) - starts])


def word_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, counts, sums): each text's hashed words as ``text << HASH_BITS | word``, and its bytes of each class."""
    keys, sums = [], np.zeros((len(texts), len(CLASSES)), np.int64)
    pieces = [(row, text[at:at + PIECE_BYTES]) for row, text in enumerate(texts)
              for at in range(0, max(len(text), 1), PIECE_BYTES)]
    held, size = [], 0
    for n, (row, piece) in enumerate(pieces):
        held.append((row, piece))
        size += len(piece) + 1
        if size < PIECE_BYTES and n + 1 < len(pieces):
            continue
        data = np.frombuffer(b" ".join([p for _, p in held]) + b" ", np.uint8)
        rows = np.array([r for r, _ in held])
        begins = np.cumsum([0] + [len(p) + 1 for _, p in held[:-1]])
        for kind, members in enumerate(CLASSES):
            np.add.at(sums[:, kind], rows, np.add.reduceat(members[data], begins, dtype=np.int64))
        starts, words = hashed_words(data)
        owner = rows[np.searchsorted(begins, starts, "right") - 1]
        keys.append(np.unique((owner << HASH_BITS) | (words >> np.uint64(64 - HASH_BITS)).astype(np.int64), return_counts=True))
        held, size = [], 0
    found, at = np.unique(np.concatenate([k for k, _ in keys]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([c for _, c in keys]), len(found)), sums


def describe(texts: list[bytes], metadata: np.ndarray) -> tuple[Features, np.ndarray]:
    """Word features of each text, and its structure with the given columns after it (one row per text)."""
    keys, counts, sums = word_counts(texts)
    owner, n = keys >> HASH_BITS, len(texts)
    value = np.log1p(counts)
    length = np.sqrt(np.bincount(owner, value * value, n))
    total, distinct, most = np.bincount(owner, counts, n), np.bincount(owner, minlength=n), np.zeros(n)
    np.maximum.at(most, owner, counts)
    size = np.array([len(t) for t in texts], np.float64)
    share = lambda part, whole: part / np.maximum(whole, 1)
    structure = np.column_stack([
        np.log1p(size), share(sums[:, LETTERS], size), share(sums[:, CAPITALS], sums[:, LETTERS]), share(sums[:, DIGITS], size),
        share(sums[:, SYMBOLS], size), share(sums[:, MARKS], size), np.log1p(share(sums[:, LETTERS], total)),
        share(sums[:, LINES], total), share(distinct, total), np.log1p(distinct), share(most, total), metadata])
    return Features(owner, keys & ((1 << HASH_BITS) - 1), value / length[owner]), structure


def with_structure(words: Features, structure: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> Features:
    """``words`` and, as further features, the structure in standard deviations from the mean."""
    n, width = structure.shape
    scaled = np.clip((structure - centre) / spread, -5, 5) / 2
    owner = np.concatenate([words.owner, np.repeat(np.arange(n), width)])
    order = np.argsort(owner, kind="stable")
    index = np.concatenate([words.index, np.tile((1 << HASH_BITS) + np.arange(width), n)])
    return Features(owner[order], index[order], np.concatenate([words.value, scaled.ravel()])[order])


def margins(model: Model, found: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's score before the logistic function, its sum of vectors, and the features' share in that."""
    begins = np.flatnonzero(np.diff(found.owner, prepend=-1))
    own = model.vectors[found.index] * found.value[:, None]
    total = np.add.reduceat(own, begins)
    pairs = 0.5 * (total * total - np.add.reduceat(own * own, begins)).sum(axis=1)
    return model.bias + np.add.reduceat(model.weights[found.index] * found.value, begins) + pairs, total, own


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(words: list[tuple[np.ndarray, np.ndarray]], structure: np.ndarray, label: np.ndarray) -> Model:
    """Fits by stochastic gradient descent with a rate of each weight's own; ``words`` has (index, value) of each text."""
    rng = np.random.default_rng(0)
    n, width = structure.shape
    size = (1 << HASH_BITS) + width
    centre, spread = structure.mean(axis=0), structure.std(axis=0) + 1e-6
    good = label.mean() * n
    bias = float(np.log((good + 1) / (n - good + 1)))
    model = Model(bias, np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)), centre, spread)
    seen = np.full((size, 1 + FACTORS), 1e-2)
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(n), -(-n // BATCH_ROWS)):
            own = [words[row] for row in rows]
            owner = np.repeat(np.arange(len(rows)), [len(index) for index, _ in own])
            found = Features(owner, *map(np.concatenate, zip(*own)))
            batch = with_structure(found, structure[rows], centre, spread)
            score, total, part = margins(model, batch)
            wrong = ((logistic(score) - label[rows]) / len(rows))[batch.owner] * batch.value
            slope = np.column_stack([wrong, wrong[:, None] * (total[batch.owner] - part)])
            order = np.argsort(batch.index, kind="stable")
            begins = np.flatnonzero(np.diff(batch.index[order], prepend=-1))
            at = batch.index[order][begins]
            step = np.add.reduceat(slope[order], begins)
            step += DECAY * np.column_stack([model.weights[at], model.vectors[at]])
            seen[at] += step * step
            step *= RATE / np.sqrt(seen[at])
            model.weights[at] -= step[:, 0]
            model.vectors[at] -= step[:, 1:]
    return model


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Features, np.ndarray]]:
    """Slices of bounded text from batches of (text, metadata, ...), with the features of their texts."""
    for batch in batches:
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        metadata = np.array(batch.column("metadata").to_pylist(), np.float64).reshape(len(texts), -1)
        group = np.cumsum([len(text) for text in texts]) // PIECE_BYTES
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
            if len(rows):
                part = slice(rows[0], rows[-1] + 1)
                yield (batch.slice(rows[0], len(rows)), *describe(texts[part], metadata[part]))


def train(texts: DataFrame, n_metadata: int, sample_rows: int = SAMPLE_ROWS) -> Model:
    """The model fitted to at most ``sample_rows`` rows of (text, metadata, label); without any it knows nothing."""
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, structure in described(batches):
            cuts = pa.array(np.searchsorted(words.owner, np.arange(len(rows) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(values)) for values in (words.index, words.value)]
            yield pa.RecordBatch.from_arrays([rows.column("label"), *lists, pa.array(list(structure))],
                                             names=["label", "words", "shares", "structure"])

    def learn(rows: pa.Table) -> pa.Table:
        lists = [[v.values.to_numpy() for v in rows[name].combine_chunks()] for name in ("words", "shares")]
        model = fit(list(zip(*lists)), np.array(rows["structure"].to_pylist()), rows["label"].to_numpy().astype(np.float64))
        return pa.table({name: [np.asarray(part, np.float64).tobytes()] for name, part in model._asdict().items()})

    found = texts.mapInArrow(examples, "label int, words array<long>, shares array<double>, structure array<double>")
    bounded = found.orderBy(F.xxhash64("words", "structure"), "label").limit(sample_rows)
    schema = ", ".join(f"{name} binary" for name in Model._fields)
    fitted = bounded.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(learn, schema).first()
    width = len(STRUCTURE) + n_metadata
    if fitted is None:
        size = (1 << HASH_BITS) + width
        return Model(0.0, np.zeros(size), np.zeros((size, FACTORS)), np.zeros(width), np.ones(width))
    bias, weights, vectors, centre, spread = (np.frombuffer(part) for part in fitted)
    return Model(float(bias[0]), weights, vectors.reshape(-1, FACTORS), centre, spread)


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                   metadata=("n_chars",), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of ``docs``: key, score (0 to 1, higher for texts like those labelled 1) and predicted (1 from 0.7 on).

    ``labels`` has the keys and labels to learn from, 0 or 1; others, and keys labelled both ways, are left out.
    ``metadata`` names columns of counts. A null text is scored as an empty one, a null count as 0. Without
    labels every score is 0.5.
    """
    counts = F.array(*(F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in metadata))
    texts = docs.select(F.col(key).alias("id"), F.col(text_col).alias("text"), counts.cast("array<double>").alias("metadata"))
    known = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(key).alias("id")).agg(
        F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("_most")).filter("label = _most").drop("_most")
    sample = stored(known.orderBy(F.xxhash64("id"), "id").limit(sample_rows), "label_sample")
    model = train(texts.join(lookup_side(sample), "id").select("text", "metadata", "label"), len(metadata), sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, structure in described(batches):
            found = logistic(margins(model, with_structure(words, structure, model.centre, model.spread))[0])
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found)], names=["id", "score"])

    scored = texts.mapInArrow(score, f"id {dict(texts.dtypes)['id']}, score double")
    return scored.select(F.col("id").alias(key), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring the model: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
