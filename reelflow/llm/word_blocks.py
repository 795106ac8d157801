"""Global distinct-word shuffle: work on each distinct word once, then bring results back by position.

A corpus repeats its words far more often than it invents new ones, so per-word work (subword
encoding, language-model scoring) is done once per distinct word of the whole corpus:

1. :func:`word_blocks` cuts every task's documents into blocks of bounded text. A block keeps its
   distinct words, spread over buckets by the word's hash, and each document's words as positions
   in that word list. A block's id is a digest of its place and content.
2. :func:`bucket_packs` explodes the blocks' words by bucket. All copies of one word meet in one
   bucket; even the commonest word is there once per block, never once per occurrence.
3. :func:`join_back` returns each bucket's per-word results to the blocks and rebuilds documents.

Blocks are read twice, for their words and for their documents. They are stored for that, or built again
(``keep=False``), which takes half the disk and needs input that gives the same rows in the same
partitions each time, as a stored table does; other input raises an error, never a wrong result.

Memory per task is bounded by one block or one bucket. Documents need no unique key.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.common import estimated_bytes, stored, task_count
from reelflow.session import ship_by_value

ship_by_value(__name__)

BLOCK_BYTES = 16_000_000
BUCKET_BYTES = 8_000_000
# UTF-8 text never holds this byte.
WORD_END = b"\xff"


def squeeze(values: np.ndarray) -> bytes:
    """An array as compressed byte planes: small numbers cost little more than their entropy."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 3)


def unsqueeze(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).reshape(-1)


def pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(WORD_END.join(words), 3)


def unpack_words(data: bytes) -> list[bytes]:
    return zstandard.decompress(data).split(WORD_END)


def word_blocks(docs: DataFrame, text_col: str, split: Callable[[bytes], list[bytes]],
                counted: str | None = None, keep: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of ``docs``: (block, docs, sizes, codes, buckets, packs).

    ``split`` turns a text (UTF-8, empty for null) into words without the byte 0xFF. ``docs`` keeps
    every other column of the input; ``sizes`` has each document's number of words. ``packs`` holds
    per bucket the distinct words and, if the boolean column ``counted`` is named, how often
    each word occurs in documents where it is true.
    """
    kept = [f for f in docs.schema.fields if f.name != text_col]
    n_buckets = max(16, min(1 << 16, -(-estimated_bytes(docs) // BUCKET_BYTES)))
    pack = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("words", T.BinaryType()),
                         T.StructField("counts", T.BinaryType())])
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(T.StructType(kept))),
        T.StructField("sizes", T.BinaryType()), T.StructField("codes", T.BinaryType()),
        T.StructField("buckets", T.BinaryType()), T.StructField("packs", T.ArrayType(pack))])
    names = [f.name for f in kept]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(schema)
        places = count(TaskContext.get().partitionId() << 32)
        code_of, held, sizes, codes, marks, size = defaultdict(count().__next__), [], [], [], [], 0

        def finish() -> pa.RecordBatch:
            words = list(code_of)
            all_codes = np.concatenate(codes) if codes else np.empty(0, np.uint32)
            lengths = np.array(sizes, np.uint32)
            bucket = np.fromiter((zlib.crc32(w) % n_buckets for w in words), np.uint16, len(words))
            if counted:
                use = np.repeat(np.array(marks, bool), lengths)
                seen = np.bincount(all_codes[use], minlength=len(words)).astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            packs = []
            for b in range(n_buckets):
                own = order[ends[b]:ends[b + 1]]
                if len(own):
                    packs.append({"bucket": b, "words": pack_words([words[i] for i in own.tolist()]),
                                  "counts": squeeze(seen[own]) if counted else None})
            digest = hashlib.blake2b(str(next(places)).encode(), digest_size=8)
            digest.update(WORD_END.join(words))
            digest.update(all_codes)
            digest.update(lengths)
            row = {"block": int.from_bytes(digest.digest(), "little", signed=True), "docs": held, "sizes": squeeze(lengths), "codes": squeeze(all_codes),
                   "buckets": squeeze(bucket), "packs": packs}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary())
            flags = batch.column(counted).to_pylist() if counted else [False] * len(texts)
            rest = batch.select(names).to_pylist()
            for text, flag, row in zip(texts, flags, rest):
                raw = text.as_py() or b""
                words = split(raw)
                codes.append(np.fromiter(map(code_of.__getitem__, words), np.uint32, len(words)))
                sizes.append(len(words))
                marks.append(bool(flag))
                held.append(row)
                size += len(raw) + 1
                if size >= block_bytes:
                    yield finish()
                    code_of, held, sizes, codes, marks, size = defaultdict(count().__next__), [], [], [], [], 0
        if held:
            yield finish()

    blocks = docs.mapInArrow(build, schema)
    return stored(blocks, "word_blocks") if keep else blocks


def bucket_packs(blocks: DataFrame) -> DataFrame:
    """One row per block and bucket: (block, bucket, words, counts), the words of a bucket together."""
    packs = blocks.select("block", F.explode("packs").alias("p")).select("block", "p.*")
    return packs.repartition(task_count(blocks.sparkSession), "bucket")


def join_back(blocks: DataFrame, answers: DataFrame, rebuild: Callable, schema: T.StructType) -> DataFrame:
    """Brings per-word ``answers`` (block, bucket, ...) back to their blocks and rebuilds documents.

    ``rebuild(docs, sizes, codes, tables)`` gets a block's document columns (an Arrow struct array),
    word counts and word codes, and ``tables``: pairs of a bucket's row and the codes of its words in order.
    It returns an Arrow table with ``schema``.
    """
    n = 2 * task_count(blocks.sparkSession)
    left = blocks.select("block", "docs", "sizes", "codes", "buckets").repartition(n, "block")

    def gather(own: pa.Table, results: pa.Table) -> pa.Table:
        bucket = unsqueeze(own["buckets"][0].as_py(), np.uint16) if own.num_rows else np.empty(0)
        order = np.argsort(bucket, kind="stable")
        sorted_buckets = bucket[order]
        tables = []
        for row in results.to_pylist():
            lo, hi = np.searchsorted(sorted_buckets, [row["bucket"], row["bucket"] + 1])
            tables.append((row, order[lo:hi]))
        if not own.num_rows or sum(len(codes) for _, codes in tables) != len(bucket):
            raise RuntimeError("the documents changed between two reads; store them first")
        docs = own["docs"].chunk(0).flatten()
        return rebuild(docs.flatten(), unsqueeze(own["sizes"][0].as_py(), np.uint32),
                       unsqueeze(own["codes"][0].as_py(), np.uint32), tables)

    return left.groupBy("block").cogroup(answers.repartition(n, "block").groupBy("block")).applyInArrow(gather, schema)
