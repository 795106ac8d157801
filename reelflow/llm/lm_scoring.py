"""Language-model scores of whole documents from a subword lattice.

The vocabulary and its scores exist; they start a unigram model over its pieces, which a few rounds of
expectation maximisation fit to the words of the training documents. A text's score is its
marginal log probability: every segmentation of every word counts, and an end symbol closes the text.
A word's probability does not depend on its neighbours, so each distinct word of the corpus
is counted and scored once (see :mod:`reelflow.llm.word_blocks`).

Words are runs of characters other than space, tab and line breaks, with A-Z in lower case. A null
text is an empty one: it has the end symbol only.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.common import read_table, stored, task_count
from reelflow.llm.piece_lattice import Lattice, Trie, batches, word_log_probabilities
from reelflow.llm.word_blocks import (bucket_packs, join_back, pack_words, squeeze, unpack_words, unsqueeze,
                                      word_blocks)
from reelflow.session import ship_by_value

ship_by_value(__name__)

VOCABULARY_FILE = "piece_bpe_32k.model"
ROUNDS = 2
# Weight of the vocabulary's own scores beside the training words, in pieces.
PRIOR_PIECES = 10_000.0
HELD_OUT = "held_out"


def lower_words(raw: bytes) -> list[bytes]:
    return raw.lower().split()


def vocabulary_scores(path: str) -> dict[str, float]:
    """Pieces and log scores of a sentencepiece model, control, byte and unused pieces left out.

    Merge vocabularies score a piece by minus its rank; that becomes the logarithm of a Zipf weight.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    own = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in own if model.get_score(i) > -1e8}
    ranks = all(s <= 0 and s == int(s) for s in scores.values())
    return {piece: float(-np.log(2 - s)) if ranks else s for piece, s in scores.items()}


def count_words(blocks: DataFrame) -> DataFrame:
    """Stored table of each bucket's distinct words with their counts in training documents."""
    schema = "bucket int, words binary, counts binary, n_tokens long, n_words long"

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            bucket = batch.column("bucket")[0].as_py()
            for words, counts in zip(batch.column("words"), batch.column("counts")):
                for word, n in zip(unpack_words(words.as_py()), unsqueeze(counts.as_py(), np.uint32).tolist()):
                    total[word] += n
        counts = np.fromiter(total.values(), np.uint64, len(total))
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array([bucket], pa.int32()), "words": pa.array([pack_words(list(total))], pa.binary()),
            "counts": pa.array([squeeze(counts)], pa.binary()), "n_tokens": pa.array([int(counts.sum())], pa.int64()),
            "n_words": pa.array([int((counts > 0).sum())], pa.int64())})

    return stored(bucket_packs(blocks).groupBy("bucket").applyInArrow(merge, schema), "word_counts")


def fit_pieces(words: DataFrame, trie: Trie, start: np.ndarray, n_ends: int, rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of the pieces, one byte and the end symbol, after ``rounds`` over all training words.

    Only expected uses per piece reach the driver, at most one row for each vocabulary piece.
    """
    spread = words.select("words", "counts").repartition(task_count(words.sparkSession))
    log_p = start
    for _ in range(rounds):
        now = log_p

        def expect(rows: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(now))
            for batch in rows:
                for packed, counted in zip(batch.column("words"), batch.column("counts")):
                    texts, counts = unpack_words(packed.as_py()), unsqueeze(counted.as_py(), np.uint64)
                    seen = np.flatnonzero(counts)
                    for own, group in batches([texts[i] for i in seen.tolist()]):
                        uses += Lattice(group, trie).expected_uses(now, counts[seen[own]])
            some = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(uses[some])], names=["piece", "uses"])

        found = spread.mapInArrow(expect, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        uses = np.exp(start) * PRIOR_PIECES
        for row in found.collect():
            # The byte's probability is shared by its 256 values.
            uses[row["piece"]] += row["uses"] / (256 if row["piece"] == trie.n_pieces else 1)
        uses[-1] += n_ends
        weights = np.ones(len(uses))
        weights[trie.n_pieces] = 256
        log_p = np.log(uses / (uses * weights).sum())
    return log_p


def start_weights(scores: dict[str, float]) -> np.ndarray:
    """The vocabulary's scores as log probabilities, with small shares for bytes and the end symbol."""
    log_p = np.concatenate([np.fromiter(scores.values(), float, len(scores)), [0.0, 0.0]])
    log_p[:-2] -= np.logaddexp.reduce(log_p[:-2]) - np.log(0.98)
    log_p[-2:] = np.log([0.01 / 256, 0.01])
    return log_p


def score_documents(docs: DataFrame, scores: dict[str, float], held_out: str = HELD_OUT, text_col: str = "text",
                    rounds: int = ROUNDS) -> DataFrame:
    """Replaces the text by its scores; the model learns from rows where ``held_out`` is not true.

    Adds n_tokens (words and the end), n_known (those that occur in training), train_tokens, base_score
    (log10 probability under add-one word frequencies) and score (log10 marginal probability of the
    subword model). Other columns stay, in one row per input row.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "_train"]
    docs = docs.drop(*added).withColumn("_train", ~F.coalesce(F.col(held_out), F.lit(False)))
    blocks = word_blocks(docs, text_col, lower_words, counted="_train")
    words = count_words(blocks)
    n_ends = docs.filter("_train").count()
    sums = words.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    train_tokens = int(sums[0] or 0) + n_ends
    base = float(np.log10(train_tokens + int(sums[1] or 0) + (n_ends > 0) + 1))

    trie = Trie.of(list(scores))
    log_p = fit_pieces(words, trie, start_weights(scores), n_ends, rounds)
    end_score = float(log_p[-1]) / np.log(10)

    answer = "block long, bucket int, counts binary, scores binary"

    def look_up(packs: pa.Table, table: pa.Table) -> pa.Table:
        known = unpack_words(table["words"][0].as_py())
        position = {word: i for i, word in enumerate(known)}
        counts = unsqueeze(table["counts"][0].as_py(), np.uint64)
        values = word_log_probabilities(known, trie, log_p) / np.log(10)
        out = []
        for row in packs.to_pylist():
            own = unpack_words(row["words"])
            at = np.fromiter(map(position.__getitem__, own), np.int64, len(own))
            out.append({"block": row["block"], "bucket": row["bucket"], "counts": squeeze(counts[at]),
                        "scores": squeeze(values[at])})
        return pa.Table.from_pylist(out, schema=pa.schema([("block", pa.int64()), ("bucket", pa.int32()),
                                                           ("counts", pa.binary()), ("scores", pa.binary())]))

    n = task_count(docs.sparkSession)
    answers = bucket_packs(blocks).groupBy("bucket").cogroup(
        words.repartition(n, "bucket").groupBy("bucket")).applyInArrow(look_up, answer)
    kept = [f for f in docs.schema.fields if f.name != text_col]

    def rebuild(columns: list[pa.Array], sizes: np.ndarray, codes: np.ndarray, tables: list) -> pa.Table:
        width = int(codes.max()) + 1 if len(codes) else 0
        counts, values = np.zeros(width, np.uint64), np.zeros(width)
        for row, own in tables:
            counts[own], values[own] = unsqueeze(row["counts"], np.uint64), unsqueeze(row["scores"], np.float64)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        total = lambda per_word: np.bincount(doc, per_word[codes], minlength=len(sizes))
        results = [sizes.astype(np.int64) + 1, total((counts > 0).astype(float)).astype(np.int64) + (n_ends > 0),
                   np.full(len(sizes), train_tokens), total(np.log10(counts + 1.0) - base) + np.log10(n_ends + 1) - base,
                   total(values) + end_score]
        return pa.Table.from_arrays([*columns, *map(pa.array, results)], names=[*(f.name for f in kept), *added[:-1]])

    kinds = [T.LongType()] * 3 + [T.DoubleType()] * 2
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in zip(added, kinds))])
    return join_back(blocks, answers, rebuild, schema).drop("_train")


def score_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores every document by a model of the six sevenths of documents that are not held out."""
    scores = vocabulary_scores(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias(HELD_OUT))
    return score_documents(docs, scores).select(
        "doc_id", HELD_OUT, "n_tokens", "n_known", "train_tokens", "base_score", "score")
