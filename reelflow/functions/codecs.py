"""Column codecs: short MD5 fingerprints, hexadecimal, gzip+Base64 packing and column encryption.

All but packing are Spark built-ins. Spark has no gzip expression, so packing runs as an
Arrow-batched pandas UDF over the Python standard library.
"""

from __future__ import annotations

import base64
import codecs
import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.session import ship_by_value

HEX_PATTERN = r"\A([0-9a-fA-F]{2})*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fingerprint(c, pad: bool = False) -> Column:
    """Lower-case hex MD5 of the UTF-8 text; without ``pad`` leading zeros are removed (one digit kept)."""
    digest = F.md5(_col(c))
    return digest if pad else F.regexp_replace(digest, r"^0+(?=.)", "")


def to_hex(c) -> Column:
    """Binary -> lower-case hex text, two digits per byte; empty bytes give empty text."""
    return F.lower(F.hex(_col(c)))


def from_hex(c) -> Column:
    """Hex text -> binary after trimming spaces; odd length or a non-hex digit gives null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(HEX_PATTERN), F.unhex(text))


def pack_text(c, charset: str = "UTF-8") -> Column:
    """Text -> single-line Base64 of a gzip stream of its bytes in ``charset``; null and empty pass through.

    A character that the set lacks is an error, as unpacking could not bring it back.
    """
    codecs.lookup(charset)

    @F.pandas_udf(T.StringType())
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if pd.isna(t) or t == "" else base64.b64encode(
            gzip.compress(t.encode(charset), compresslevel=6)).decode("ascii"))
    return pack(_col(c))


def unpack_text(c, charset: str = "UTF-8") -> Column:
    """Inverse of :func:`pack_text`; blank text passes through, undecodable text gives null."""
    codecs.lookup(charset)

    def one(text):
        if pd.isna(text) or text.strip() == "":
            return text
        try:
            return gzip.decompress(base64.b64decode(text, validate=False)).decode(charset)
        except (ValueError, OSError, EOFError, zlib.error):
            return None

    @F.pandas_udf(T.StringType())
    def unpack(texts: pd.Series) -> pd.Series:
        return texts.map(one)
    return unpack(_col(c))


def encoded_length(c, charset: str) -> Column:
    """Number of bytes of the text in ``charset``; null for null."""
    codecs.lookup(charset)

    @F.pandas_udf(T.LongType())
    def length(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if pd.isna(t) else len(t.encode(charset))).astype("Int64")
    return length(_col(c))


def _secret(value: str) -> Column:
    """``value`` as a column that is read from a one-row table, so that neither plans nor event logs show it."""
    return SparkSession.active().createDataFrame([(value,)], "secret string").scalar()


def encrypt(c, key: str, deterministic: bool = False) -> Column:
    """Lower-case hex AES-GCM ciphertext of the UTF-8 text.

    By default every value gets a random IV. With ``deterministic`` the IV is derived from the key
    and the value (synthetic IV), so equal values give equal tokens and can still be joined, at the
    cost of revealing which values are equal. The key stays out of query plans.
    """
    text, hidden = _col(c), _secret(key)
    if deterministic:
        iv = F.substring(F.unhex(F.sha2(F.concat(hidden, F.lit("\u0000"), text), 256)), 1, 12)
        cipher = F.aes_encrypt(text, hidden, F.lit("GCM"), F.lit("DEFAULT"), iv)
    else:
        cipher = F.aes_encrypt(text, hidden, F.lit("GCM"))
    return F.lower(F.hex(cipher))


def decrypt(c, key: str) -> Column:
    """Text from a token of :func:`encrypt`; a wrong key or damaged token gives null."""
    return F.try_aes_decrypt(from_hex(c), _secret(key), F.lit("GCM")).cast("string")


ship_by_value(__name__)
