"""Column jobs: apply a per-value codec or check to chosen columns of a whole table.

Each function returns the table with the named columns replaced (or, for the filter, the rows
kept), so a job can protect, fingerprint, pack or validate any columns in one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.codecs import decrypt, encrypt, fingerprint, from_hex, pack_text, to_hex, unpack_text
from reelflow.functions.digits import is_unicode_digits
from reelflow.functions.times import ACCESS_LOG_TIME_FORMAT, day_keys, parse_log_time


def _replace(df: DataFrame, cols: list[str], fn) -> DataFrame:
    chosen = set(cols)
    return df.select(*[fn(F.col(c)).alias(c) if c in chosen else F.col(c) for c in df.columns])


def fingerprint_columns(df: DataFrame, cols: list[str], pad: bool = False) -> DataFrame:
    """MD5 fingerprints of text columns; without ``pad`` leading zeros are dropped."""
    return _replace(df, cols, lambda c: fingerprint(c, pad))


def hex_columns(df: DataFrame, cols: list[str], decode: bool = False) -> DataFrame:
    """Binary columns to lower-case hex text, or (``decode``) hex text back to binary."""
    return _replace(df, cols, from_hex if decode else to_hex)


def pack_payloads(df: DataFrame, cols: list[str], unpack: bool = False, charset: str = "UTF-8") -> DataFrame:
    """Text columns to single-line Base64 of gzip, or (``unpack``) back to text."""
    return _replace(df, cols, lambda c: (unpack_text if unpack else pack_text)(c, charset))


def protect_columns(df: DataFrame, cols: list[str], key: str, deterministic: bool = False,
                    decrypt_values: bool = False) -> DataFrame:
    """Text columns to hex AES-GCM tokens under ``key`` (or back, with ``decrypt_values``)."""
    if decrypt_values:
        return _replace(df, cols, lambda c: decrypt(c, key))
    return _replace(df, cols, lambda c: encrypt(c, key, deterministic))


def filter_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose ``cols`` are all non-empty Unicode decimal digits (null fails the check)."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & is_unicode_digits(c)
    return df.filter(keep)


def parse_log_times(df: DataFrame, col: str, name: str = "event_ts", fmt: str = ACCESS_LOG_TIME_FORMAT) -> DataFrame:
    """Adds ``name``: the instant of each access-log time text in ``col`` (null when invalid)."""
    return df.withColumn(name, parse_log_time(col, fmt))


def add_day_keys(df: DataFrame, ts: str, offset: int = 0, as_of: dt.date | str | None = None,
                 dash: str = "day_dash", slash: str = "day_slash") -> DataFrame:
    """Adds yyyy-MM-dd and yyyy/MM/dd keys of the day of ``ts`` shifted by ``offset`` days."""
    d, s = day_keys(ts, offset, as_of)
    return df.withColumn(dash, d).withColumn(slash, s)
