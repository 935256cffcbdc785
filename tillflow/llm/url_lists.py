"""Filter crawled URLs by dated lists, as the lists stood when each page was fetched.

A list changes over time: entries are added and removed on dates. Each entry
becomes validity intervals. A capture is looked up under every name that could
be listed for it (its host, the domains above, the path prefixes) and meets the
interval that holds its fetch time. The longest active entry decides, so a
narrow exception can allow part of a blocked site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Intervals are cut at multiples of so many days, so that captures meet only the entries of their own time.
SPAN_DAYS = 32

_SPAN = SPAN_DAYS * 86_400


def names_of(url: Column) -> Column:
    """Every name that a list could hold for a URL: "a.b.com", "b.com", "com", and "a.b.com/x", "a.b.com/x/y"."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)", 1)
    labels, steps = F.split(host, r"\."), F.array_remove(F.split(path, "/"), "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    folders = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda k: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, k), "/")))
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.concat(domains, folders)).otherwise(F.array().cast("array<string>"))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals during which entries were active.

    ``entries`` has ``name``, ``verdict`` ("block", "allow" or "remove") and
    ``since``. Each lasts until the next change of its name. Of several changes at one
    moment a removal counts before an allowance, and that before a block. Rows with a
    NULL are left out. Returns name, verdict, valid_from and valid_to (NULL: still active).
    """
    weight = F.when(F.col("verdict") == "remove", 2).when(F.col("verdict") == "allow", 1).when(F.col("verdict") == "block", 0)
    listed = F.rtrim(F.col("name"), F.lit("/"))
    name = F.concat(F.lower(F.substring_index(listed, "/", 1)), F.regexp_replace(listed, "^[^/]*", ""))  # paths keep their case
    changes = entries.select(name.alias("name"), "since", weight.alias("w")).dropna().groupBy(
        "name", "since").agg(F.max("w").alias("w"))
    lasting = changes.withColumn("valid_to", F.expr("lead(since) OVER (PARTITION BY name ORDER BY since)"))
    return lasting.filter(F.col("w") < 2).select(
        "name", F.when(F.col("w") == 1, "allow").otherwise("block").alias("verdict"),
        F.col("since").alias("valid_from"), "valid_to")


def judge(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Add ``kept``, ``entry`` and ``valid_from`` to every capture.

    ``entry`` is the longest listed name active at fetch time, ``valid_from`` the
    start of its interval; both are NULL when none was active. A capture is
    dropped (``kept`` false) when that entry blocks. Without a URL, a host or a time
    nothing can be active. Rows are kept one for one; columns of these names are replaced.
    """
    captures = captures.drop(*(c for c in ("kept", "entry", "valid_from") if c not in (url, fetched)))
    span = F.floor(F.unix_timestamp("at") / _SPAN)
    distinct = captures.select(F.col(url).alias("url"), F.col(fetched).alias("at")).dropna().distinct()
    looked_up = distinct.select("url", "at", span.alias("span"), F.explode(names_of(F.col("url"))).alias("name"))
    last = F.lit(distinct.agg(F.max("at")).first()[0]).cast("timestamp")  # one value; NULL without captures
    first_span = F.floor(F.unix_timestamp("valid_from") / _SPAN)
    last_span = F.floor(F.unix_timestamp(F.least(F.coalesce("valid_to", last), last)) / _SPAN)
    active = validity(entries).filter(F.col("valid_from") <= last).select(
        "name", "verdict", "valid_from", "valid_to", F.explode(F.sequence(first_span, last_span)).alias("span"))
    found = looked_up.join(active, ["name", "span"]).filter(
        (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    decided = found.groupBy("url", "at").agg(
        F.max(F.struct(F.length("name").alias("size"), "name", "verdict", "valid_from")).alias("entry"))
    joined = captures.alias("c").join(
        decided.alias("d"), (F.col(f"c.{url}") == F.col("d.url")) & (F.col(f"c.{fetched}") == F.col("d.at")), "left")
    return joined.select("c.*", F.coalesce(F.col("d.entry.verdict") != "block", F.lit(True)).alias("kept"),
                         F.col("d.entry.name").alias("entry"), F.col("d.entry.valid_from").alias("valid_from"))
