"""JSON fields of the operation log: property arrays, client objects and record serialisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def parse_whole(c: Column) -> Column:
    """The JSON value that the whole text is, else null.

    ``try_parse_json`` stops after the first value and ignores what follows. A text with anything more does not
    also parse as the only element of an array and as the value of an object's field.
    """
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"x":'), c, F.lit("}")))
    return F.when((F.size(elements) == 1) & field.isNotNull(), F.try_parse_json(c))


def _variant_array(c: Column) -> Column:
    return F.try_variant_get(parse_whole(c), "$", "array<variant>")


def normalized_object(m: Column) -> Column:
    """A canonical text of a JSON object given as ``map<string, variant>``.

    Keys come sorted from the variant encoding; every number is rewritten, so 1, 1.0 and 1e0 give the same text while
    strings and nested values keep their JSON form. Numbers that decimals can hold stay exact, others become doubles.
    """
    def number(val: Column) -> Column:
        exact, rounded = val.try_cast("decimal(38,18)"), val.cast("double")
        return F.when(exact.cast("double") == rounded, exact.cast("string")).otherwise(rounded.cast("string"))

    return F.to_json(F.transform_values(m, lambda key, val: F.when(
        F.to_json(val).rlike(r"^-?[0-9]"), number(val)).otherwise(F.to_json(val))))


def explode_json_events(df: DataFrame, json_col: str, keep: list[str], k: str = "k", v: str = "v") -> DataFrame:
    """One row per distinct object element of the JSON array in ``json_col``, per input row.

    Objects are equal when they have the same keys and equal values, numbers compared as numbers
    (key order, spacing and 1 versus 1.0 or 1e0 do not matter). Non-object elements are skipped;
    null, malformed or non-array text gives no rows. Output: ``keep`` columns, ``k`` as text and
    ``v`` as a double (null when absent).
    """
    objects = F.filter(F.transform(_variant_array(F.col(json_col)), lambda e: e.try_cast("map<string,variant>")),
                       lambda m: m.isNotNull())
    entries = F.transform(objects, lambda m: F.struct(
        normalized_object(m).alias("n"),
        F.element_at(m, F.lit(k)).try_cast("string").alias("k"),
        F.element_at(m, F.lit(v)).try_cast("double").alias("v")))
    first = F.filter("_all", lambda e, i: F.array_position(F.col("_all.n"), e["n"]) == i + 1)
    exploded = df.select(*keep, entries.alias("_all")).select(*keep, F.explode(first).alias("_e"))
    return exploded.select(*keep, F.col("_e.k").alias(k), F.col("_e.v").alias(v))


def json_object_fields(df: DataFrame, json_col: str, keep: list[str], fields: list[str]) -> DataFrame:
    """Typed string fields of a JSON object column; rows whose text is not a JSON object are dropped."""
    parsed = df.select(*keep, parse_whole(F.col(json_col)).alias("_j"))
    parsed = parsed.filter(F.col("_j").isNotNull() & F.schema_of_variant("_j").startswith("OBJECT"))
    return parsed.select(*keep, *[F.try_variant_get("_j", f"$.{f}", "string").alias(f) for f in fields])


def rows_to_json(df: DataFrame, cols: list[str], name: str = "json") -> DataFrame:
    """Adds ``name``: each row's ``cols`` as a compact JSON object, null fields written as null.

    A row that cannot be serialised gets an empty string.
    """
    record = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.withColumn(name, F.coalesce(record, F.lit("")))


def json_to_rows(df: DataFrame, json_col: str, schema: str, keep: list[str] | None = None) -> DataFrame:
    """Typed records parsed from JSON text; null, empty or malformed text gives no row."""
    keep = keep or []
    valid = df.filter(parse_whole(F.col(json_col)).isNotNull())
    parsed = valid.select(*keep, F.from_json(F.col(json_col), schema).alias("_r"))
    return parsed.select(*keep, "_r.*")
