"""Byte-level BPE encoding and decoding of a corpus by a global distinct-word shuffle.

Texts are cut at single spaces that have a non-space on either side. The split pattern never
joins characters across such a place, so encoding the pieces one by one equals encoding the
text. Every distinct piece of the corpus is encoded once (see :mod:`reelflow.llm.word_blocks`) and
the ids come back to the documents by position. Decoding looks each id up in the token-byte table,
which the vocabulary bounds.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.common import read_table
from reelflow.llm.word_blocks import bucket_packs, join_back, unpack_words, word_blocks
from reelflow.session import ship_by_value

ship_by_value(__name__)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# A block's text, ids and pieces are in memory at once, in two Python processes per task when ids are decoded too.
BLOCK_BYTES = 6_000_000
# The split pattern the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOUBLE_SPACE = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def cut_at_spaces(raw: bytes) -> list[bytes]:
    """A text's pieces. All but the first stand for themselves after a space; the first gets a
    space in front to tell it apart, since no later piece begins with one."""
    if not raw:
        return []
    text = raw.decode("utf-8")
    pieces = raw.split(b" ") if not _DOUBLE_SPACE.search(text) else [p.encode("utf-8") for p in _CUT.split(text)]
    pieces[0] = b" " + pieces[0]
    return pieces


def piece_text(piece: bytes) -> str:
    return (piece[1:] if piece.startswith(b" ") else b" " + piece).decode("utf-8")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file, read where the job is planned."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                     pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the text replaced by ``ids``: its token ids as little-endian unsigned 32-bit integers.

    One row per input row, in no particular order; all other columns are kept. A null or empty text
    has no ids. Special tokens in a text are encoded as ordinary text. A column ``ids`` of the input
    is replaced. ``docs`` must be a stored table or a projection of one, as it is read twice.
    """
    docs = docs.drop("ids") if text_col != "ids" else docs
    blocks = word_blocks(docs, text_col, cut_at_spaces, keep=False, block_bytes=BLOCK_BYTES)

    answer = "block long, bucket int, sizes binary, ids binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        from reelflow.llm.word_blocks import squeeze
        encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("sizes", pa.binary()), ("ids", pa.binary())])
        known: dict[bytes, bytes] = {}
        for batch in batches:
            # One pack at a time: a bucket has a pack of every block of the corpus.
            for block, bucket, packed in zip(*(batch.column(c) for c in ("block", "bucket", "words"))):
                words = unpack_words(packed.as_py())
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(piece_text(word)), np.uint32).tobytes()
                found = [known[w] for w in words]
                sizes = np.fromiter(map(len, found), np.uint32, len(found)) // 4
                ids = np.frombuffer(b"".join(found), np.uint32)
                yield pa.RecordBatch.from_pylist([{"block": block.as_py(), "bucket": bucket.as_py(),
                                                   "sizes": squeeze(sizes), "ids": squeeze(ids)}], schema=schema)

    answers = bucket_packs(blocks).groupBy("bucket").applyInArrow(encode, answer)
    kept = [f for f in docs.schema.fields if f.name != text_col]

    def rebuild(columns: list[pa.Array], sizes: np.ndarray, codes: np.ndarray, tables: list) -> pa.Table:
        from reelflow.llm.word_blocks import unsqueeze
        table = [b""] * sum(len(own) for _, own in tables)
        for row, own in tables:
            ends = np.cumsum(unsqueeze(row["sizes"], np.uint32)) * 4
            raw = unsqueeze(row["ids"], np.uint32).astype("<u4").tobytes()
            start = 0
            for code, end in zip(own.tolist(), ends.tolist()):
                table[code] = raw[start:end]
                start = end
        out, start = [], 0
        for n in sizes.tolist():
            out.append(b"".join(map(table.__getitem__, codes[start:start + n].tolist())))
            start += n
        return pa.Table.from_arrays([*columns, pa.array(out, pa.binary())], names=[*(f.name for f in kept), "ids"])

    return join_back(blocks, answers, rebuild, T.StructType([*kept, T.StructField("ids", T.BinaryType())]))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], name: str = "decoded") -> DataFrame:
    """Adds the bytes that ``ids`` stand for; null for null ids. Raises on an id outside the vocabulary."""
    schema = T.StructType([*(f for f in encoded.schema.fields if f.name != name), T.StructField(name, T.BinaryType())])
    columns = [f.name for f in schema.fields[:-1]]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            texts = [None if ids.as_py() is None else
                     b"".join(map(token_bytes.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist()))
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.binary())],
                                             names=[*columns, name])

    return encoded.mapInArrow(decode, schema)


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens and SHA-256 digests of its ids and of the bytes they decode to."""
    encoded = encode_documents(docs.select("doc_id", "text"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document with the multilingual ranks, decodes the ids and reports digests of both."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return round_trip(read_table(spark, data_dir, "documents"), ranks)
