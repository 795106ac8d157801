"""Resolves "not modified" revisit records of web captures to the response they stand for.

A crawler that asks again for an unchanged page stores a short revisit record instead of the page. Each revisit
is matched with the latest earlier full response of the same canonical URL (an as-of join). If a validator
agrees, the revisit gets that response's body, and its headers with those replaced that a "not modified" answer may
update. Captures are sorted by URL and time over all partitions and each partition is scanned alone, with
the last response of the partitions before it handed over, so one URL may hold any share of the captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.common import lookup_side, stored, task_count

# Headers of the stored response that a "not modified" answer must not replace: they describe the stored body.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]
# Query parameters that name the visitor's way to a page, not the page.
TRACKING = "utm_[a-z]+|gclid|fbclid|ref"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking parameters and final slash.

    The host is in lower case and query parameters are sorted. Text that is no URL stays as it is.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    part = lambda n: F.regexp_extract(plain, r"^(?i:https?)://(?:[^/?@]*@)?([^/?]*)([^?]*)\??(.*)$", n)
    host = F.regexp_replace(F.regexp_replace(F.lower(part(1)), r":(80|443)?$", ""), r"^www\.", "")
    kept = F.filter(F.split(part(3), "&"), lambda p: (p != "") & ~p.rlike(f"^(?:{TRACKING})(?:=|$)"))
    query = F.array_join(F.array_sort(kept), "&")
    joined = F.concat(host, F.regexp_replace(part(2), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query))
                      .otherwise(F.lit("")))
    return F.when(host != "", joined).otherwise(plain)


def lower_names(headers: Column) -> Column:
    """The headers with lower-case names; of names that then agree the last one in order counts."""
    entries = F.array_sort(F.transform(F.map_entries(headers), lambda e: F.struct(
        F.lower(e.key).alias("key"), e.value.alias("value"))))
    last = F.filter(entries, lambda e, i: F.coalesce(F.get(entries, i + 1).key != e.key, F.lit(True)))
    return F.coalesce(F.map_from_entries(last), F.expr("cast(map() as map<string, string>)"))


def latest_responses(captures: DataFrame) -> DataFrame:
    """Per revisit (record_id, headers, source_id, source_headers): the latest earlier response of its URL, or nulls.

    Bodies stay out of this. At equal times the order is that of record ids.
    """
    order = ["url_key", "fetched_at", "record_id"]
    slim = captures.select(canonical_url(F.col("url")).alias("url_key"), "fetched_at", "record_id", "kind",
                           lower_names(F.col("headers")).alias("headers"))
    slim = slim.filter("url_key IS NOT NULL AND fetched_at IS NOT NULL")
    spread = slim.repartitionByRange(task_count(captures.sparkSession), *order)
    rows = stored(spread.withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(F.col("kind") == "response", F.struct(
        F.col("record_id").alias("source_id"), F.col("fetched_at").alias("source_at"), F.col("headers").alias("source_headers")))
    # The last response of each part, for the parts after it that go on with the same URL: a row per part.
    ends = rows.filter("kind = 'response'").groupBy("part").agg(F.max_by(
        F.struct("url_key", response.alias("carried")), F.struct(*order)).alias("end"))
    starts = rows.groupBy("part").agg(F.min("url_key").alias("url_key"))
    before = Window.orderBy("part")
    carried = starts.join(ends, "part", "left").withColumn(
        "last", F.last("end", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)))
    carried = stored(carried.filter("last.url_key = url_key").select(
        F.col("part").alias("_part"), F.col("url_key").alias("_key"), "last.carried"), "carried_responses")
    own = Window.partitionBy("part", "url_key").orderBy("fetched_at", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    found = rows.withColumn("found", F.last(response, ignorenulls=True).over(own)).filter("kind = 'revisit'")
    joined = found.join(lookup_side(carried, 4096), (F.col("part") == F.col("_part")) & (F.col("url_key") == F.col("_key")),
                        "left")
    return joined.withColumn("found", F.coalesce("found", "carried")).select("record_id", "headers", "found.*")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Per revisit: record_id, source_id, status, headers and body.

    ``captures`` has record_id, url, fetched_at, kind (``response`` or ``revisit``), headers (a map) and body. The
    status is ``resolved``, ``changed`` (no validator agrees with the latest earlier response) or
    ``missing`` (there is none, or the revisit has no URL or time). Only resolved revisits have a source, merged headers
    and a body. An entity tag decides if both records have one, else the date of the last change. Weak tags
    compare by their value. A response stored several times with one id and time counts once, with its greatest body.
    """
    found = latest_responses(captures)
    tag = lambda headers: F.regexp_replace(F.get(F.array(F.col(headers)["etag"]), F.lit(0)), "^W/", "")
    date = lambda headers: F.col(headers)["last-modified"]
    agrees = F.coalesce(tag("headers") == tag("source_headers"), date("headers") == date("source_headers"), F.lit(False))
    status = F.when(F.col("source_id").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(BODY_HEADERS))
    older = F.map_filter("source_headers", lambda name, _: ~F.map_contains_key(updates, name))
    judged = found.withColumn("status", status)
    good = F.col("status") == "resolved"
    judged = stored(judged.select("record_id", "status", "source_at", F.when(good, F.col("source_id")).alias("source_id"),
                                  F.when(good, F.map_concat(older, updates)).alias("headers")), "judged_revisits")
    bodies = captures.filter("kind = 'response'").groupBy(
        F.col("record_id").alias("source_id"), F.col("fetched_at").alias("source_at")).agg(F.max("body").alias("body"))
    resolved = judged.filter(good).join(bodies, ["source_id", "source_at"])
    columns = ["record_id", "source_id", "status", "headers", "body"]
    rest = judged.filter(~good).withColumn("body", F.lit(None).cast("string"))
    unplaced = captures.filter("kind = 'revisit' AND (url IS NULL OR fetched_at IS NULL)").select(
        "record_id", F.lit(None).cast(dict(captures.dtypes)["record_id"]).alias("source_id"), F.lit("missing").alias("status"),
        F.lit(None).cast("map<string, string>").alias("headers"), F.lit(None).cast("string").alias("body"))
    return resolved.select(columns).union(rest.select(columns)).union(unplaced)
