"""Typed training examples from LibSVM lines, and TFRecord files of ``tf.train.Example`` records.

Both directions are a Spark data source named ``tfrecord``. Tasks write to a hidden folder beside the target; once all
have succeeded, the commit step moves exactly the files they reported to their final names, so readers never see partial
output and a retried task's abandoned attempt is never published. Paths may name any file system that Arrow can open
(``file``, ``hdfs``, ``s3``, ``gs`` and others); a path without a scheme is a local or mounted one.

Framing per record: little-endian uint64 length, masked CRC-32C of the length bytes, the
payload, masked CRC-32C of the payload. Payloads are protobuf ``Example`` messages whose
features are ``label`` (int64), one int64 list per ``ints`` entry and one float list per
``floats`` entry.
"""

from __future__ import annotations

import struct
import uuid
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from reelflow.session import ship_by_value

EXAMPLE_SCHEMA = "label bigint, ints map<string,bigint>, floats map<string,float>"


def libsvm_to_examples(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """(label, ints, floats) from ``label name:value ...`` lines.

    The label must be an integral number (``1.0`` reads as 1). Each ``name:value`` token is a
    feature named by its text; a value of ASCII digits only is an int64, anything else a float32.
    A repeated name keeps its last value.
    """
    tokens = F.filter(F.split(F.col(line_col), sep if sep != " " else " +"), lambda t: t != "")
    staged = lines.select(tokens.alias("_t"))
    label_num = F.get(F.col("_t"), 0).try_cast("double")
    pairs = F.transform(F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))), lambda t: F.split(t, ":", 2))
    staged = staged.select(F.when(label_num == F.floor(label_num), label_num.cast("bigint")).alias("label"),
                           F.reverse(F.transform(pairs, lambda p: F.struct(
                               F.get(p, 0).alias("k"), F.get(p, 1).alias("v")))).alias("_r"))
    # Last value wins: keep the first occurrence of each name in the reversed list.
    staged = staged.select("label", F.transform("_r", lambda p: p["k"]).alias("_k"), "_r")
    last = F.filter("_r", lambda p, i: F.array_position(F.col("_k"), p["k"]) == i + 1)
    staged = staged.select("label", F.reverse(last).alias("_p"))
    ints = F.map_from_entries(F.transform(F.filter("_p", lambda p: _ascii_digits(p["v"])),
                                          lambda p: F.struct(p["k"], p["v"].try_cast("bigint"))))
    floats = F.map_from_entries(F.transform(F.filter("_p", lambda p: ~_ascii_digits(p["v"])),
                                            lambda p: F.struct(p["k"], p["v"].try_cast("float"))))
    return staged.select("label", ints.alias("ints"), floats.alias("floats")).filter(F.col("label").isNotNull())


def _ascii_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(r"\A[0-9]+\z"), F.lit(False))


# --- CRC-32C (Castagnoli), table generated from the reflected polynomial ---------------------

_CRC_POLY = 0x82F63B78
_CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_TABLE = np.where(_CRC_TABLE & 1, (_CRC_TABLE >> 1) ^ _CRC_POLY, _CRC_TABLE >> 1).astype(np.uint32)
_CRC_LIST = _CRC_TABLE.tolist()
# Below this many texts of a length, stepping through them one by one is faster than array steps.
_FEW_TEXTS = 32


def crc32c(data: bytes, crc: int = 0xFFFFFFFF) -> int:
    """CRC-32C of ``data``, continuing from the inner state ``crc``."""
    table = _CRC_LIST
    for b in data:
        crc = table[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def masked_crcs(texts: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of every text, taking one byte of all texts in each step."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = (np.cumsum(lengths) - lengths)[order]
    longest_first = lengths[order]
    crc = np.full(len(texts), 0xFFFFFFFF, np.uint32)
    step, left = 0, int(np.count_nonzero(longest_first))
    while left >= _FEW_TEXTS:
        part = crc[:left]
        crc[:left] = _CRC_TABLE[(part ^ data[starts[:left] + step]) & 0xFF] ^ (part >> 8)
        step += 1
        left = int(np.searchsorted(-longest_first, -step, side="left"))
    crc ^= 0xFFFFFFFF
    for i in range(left):
        crc[i] = crc32c(texts[order[i]][step:], int(crc[i]) ^ 0xFFFFFFFF)
    out = np.empty_like(crc)
    out[order] = ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
    return out


def frames(payloads: list[bytes]) -> bytes:
    """The payloads as consecutive TFRecord records."""
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    parts = zip(lengths, masked_crcs(lengths).tolist(), payloads, masked_crcs(payloads).tolist())
    return b"".join(n + struct.pack("<I", n_crc) + p + struct.pack("<I", p_crc) for n, n_crc, p, p_crc in parts)


# --- Minimal protobuf encoding of tf.train.Example ------------------------------------------

def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(number: int, payload: bytes) -> bytes:
    return _varint((number << 3) | 2) + _varint(len(payload)) + payload


def _int64_feature(values: list[int]) -> bytes:
    return _field(3, _field(1, b"".join(_varint(v) for v in values)))


def _float_feature(values: list[float]) -> bytes:
    return _field(2, _field(1, struct.pack(f"<{len(values)}f", *values)))


def encode_example(label: int, ints: dict, floats: dict) -> bytes:
    entries = [("label", _int64_feature([int(label)]))]
    entries += [(k, _int64_feature([int(v)])) for k, v in (ints or {}).items() if v is not None]
    entries += [(k, _float_feature([float(v)])) for k, v in (floats or {}).items() if v is not None]
    features = b"".join(_field(1, _field(1, k.encode("utf-8")) + _field(2, v)) for k, v in entries)
    return _field(1, features)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return result, pos


def _fields(buf: bytes):
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        number, wire = key >> 3, key & 7
        if wire == 2:
            size, pos = _read_varint(buf, pos)
            yield number, buf[pos:pos + size]
            pos += size
        elif wire == 0:
            value, pos = _read_varint(buf, pos)
            yield number, value
        elif wire == 5:
            yield number, buf[pos:pos + 4]
            pos += 4
        elif wire == 1:
            yield number, buf[pos:pos + 8]
            pos += 8
        else:
            raise ValueError(f"unsupported wire type {wire}")


def _int64_values(lst: bytes) -> list[int]:
    out = []
    for _, v in _fields(lst):
        if isinstance(v, bytes):
            p = 0
            while p < len(v):
                x, p = _read_varint(v, p)
                out.append(x)
        else:
            out.append(v)
    return [x - (1 << 64) if x >= 1 << 63 else x for x in out]


def _float_values(lst: bytes) -> list[float]:
    out = []
    for _, v in _fields(lst):
        out.extend(struct.unpack(f"<{len(v) // 4}f", v))
    return out


def decode_example(payload: bytes) -> tuple[int | None, dict, dict]:
    """(label, ints, floats) of an ``Example`` written by :func:`encode_example`."""
    label, ints, floats = None, {}, {}
    for _, features in _fields(payload):
        for _, entry in _fields(features):
            name, feature = None, b""
            for n, v in _fields(entry):
                if n == 1:
                    name = v.decode("utf-8")
                elif n == 2:
                    feature = v
            for kind, lst in _fields(feature):
                if kind == 3:
                    values = _int64_values(lst)
                    if name == "label":
                        label = values[0]
                    else:
                        ints[name] = values[0]
                elif kind == 2:
                    floats[name] = _float_values(lst)[0]
    return label, ints, floats


# Records whose checksums are verified together hold about this many bytes.
CHECKED_BYTES = 4 << 20


def _checked(records: list[tuple[bytes, int, bytes, int]], name: str) -> list[bytes]:
    lengths, length_crcs, payloads, payload_crcs = zip(*records)
    if masked_crcs(lengths).tolist() != list(length_crcs) or masked_crcs(payloads).tolist() != list(payload_crcs):
        raise ValueError(f"bad checksum in {name}")
    return payloads


def read_records(stream, name: str):
    """Yields each record payload of an open TFRecord file, checking both checksums."""
    records, size = [], 0
    while head := stream.read(12):
        length, length_crc = struct.unpack("<QI", head) if len(head) == 12 else (0, -1)
        if length_crc != masked_crcs([head[:8]])[0]:
            raise ValueError(f"bad length checksum in {name}")
        body = stream.read(length + 4)
        if len(body) != length + 4:
            raise ValueError(f"{name} ends within a record")
        records.append((head[:8], length_crc, body[:-4], struct.unpack("<I", body[-4:])[0]))
        size += length
        if size >= CHECKED_BYTES:
            yield from _checked(records, name)
            records, size = [], 0
    if records:
        yield from _checked(records, name)


# --- Spark data source ----------------------------------------------------------------------

def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``path`` names, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else path)


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        self.path = path


class _TFRecordReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        files, base = file_system(self.path)
        found = [f.path for f in files.get_file_info(fs.FileSelector(base, recursive=True))]
        return [_FilePartition(p) for p in sorted(found) if p.endswith(".tfrecord") and "/_temporary-" not in p]

    def read(self, partition):
        if partition is None:  # what Spark passes where there are no files
            return
        with file_system(self.path)[0].open_input_stream(partition.path) as stream:
            for payload in read_records(stream, partition.path):
                yield decode_example(payload)


@dataclass
class _Written(WriterCommitMessage):
    files: list[tuple[str, str]]


class _TFRecordWriter(DataSourceArrowWriter):
    """Writes rows to one file per task and folder; rows of a folder should come together."""

    def __init__(self, path: str):
        self.path = path
        self.run = uuid.uuid4().hex
        files, base = file_system(path)
        self.base = base.rstrip("/")
        self.temp = f"{self.base}/_temporary-{self.run}"
        files.create_dir(self.temp, recursive=True)

    def write(self, iterator):
        files, written, out, current = file_system(self.path)[0], [], None, None
        for batch in iterator:
            for folder, rows in groupby(batch.to_pylist(), key=lambda r: r["folder"]):
                if out is None or folder != current:
                    if out is not None:
                        out.close()
                    written.append((f"{self.temp}/{uuid.uuid4().hex}", folder))
                    out, current = files.open_output_stream(written[-1][0]), folder
                out.write(frames([encode_example(r["label"], dict(r["ints"] or ()), dict(r["floats"] or ()))
                                  for r in rows]))
        if out is not None:
            out.close()
        return _Written(written)

    def commit(self, messages):
        files = file_system(self.path)[0]
        written = sorted((folder, temp) for m in messages if m is not None for temp, folder in m.files)
        for i, (folder, temp) in enumerate(written):
            target = f"{self.base}/{folder}".rstrip("/")
            files.create_dir(target, recursive=True)
            files.move(temp, f"{target}/part-{i:05d}-{self.run[:8]}.tfrecord")
        files.delete_dir(self.temp)

    def abort(self, messages):
        file_system(self.path)[0].delete_dir(self.temp)


class TFRecordDataSource(DataSource):
    """``tfrecord`` format: ``(label, ints, floats)`` example tables; when written, with the ``folder`` of each row."""

    @classmethod
    def name(cls) -> str:
        return "tfrecord"

    def schema(self) -> str:
        return EXAMPLE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _TFRecordReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _TFRecordWriter(self.options["path"])


def write_tfrecords(examples: DataFrame, path: str, by: str | None = None) -> int:
    """Adds (label, ints, floats) rows as TFRecord files under ``path``; returns the record count.

    One file per non-empty task partition, published only after the whole job has succeeded. With ``by``, each value of
    that column has its own folder ``<by>=<value>``.
    """
    examples.sparkSession.dataSource.register(TFRecordDataSource)
    folder = F.lit("") if by is None else F.concat(F.lit(f"{by}="), F.col(by).cast("string"))
    rows = examples.select("label", "ints", "floats", folder.alias("folder"))
    if by is not None:
        rows = rows.repartitionByRange("folder", F.xxhash64("label", F.to_json("ints"), F.to_json("floats"))) \
            .sortWithinPartitions("folder")
    counted = Observation()
    rows.observe(counted, F.count(F.lit(1)).alias("records")).write.format("tfrecord").mode("append").save(path)
    return counted.get["records"]


def read_tfrecords(spark, path: str) -> DataFrame:
    """(label, ints, floats) rows from the TFRecord files anywhere under ``path``."""
    spark.dataSource.register(TFRecordDataSource)
    return spark.read.format("tfrecord").load(path)


ship_by_value(__name__)
