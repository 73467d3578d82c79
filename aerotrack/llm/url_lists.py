"""URL filtering against lists that change over time.

A list entry is a domain (``example.org``, which covers its subdomains) or a domain with a
path (``example.org/ads``, which covers all below it). Dated changes become intervals in
which an entry holds, and every capture meets the entries that held when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.rtrim(host, F.lit(".")), F.rtrim(F.regexp_extract(url, parts, 2), F.lit("/"))


def url_keys(url: Column) -> Column:
    """All entries that could cover a URL: each parent domain, alone and with each path prefix."""
    host, path = _host_and_path(url)
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.transform(folders, lambda _, i: F.array_join(F.slice(folders, 1, i + 1), "/"))
    both = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    return F.array_distinct(F.filter(both, lambda k: k != ""))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (list, entry, blocks, since, until) from rows (list, entry, action, changed_at).

    ``action`` is ``block``, ``allow`` or ``remove``; an interval lasts until the next change
    of the same entry (until: null while it lasts). Of changes at the same time the one last in
    the order remove, block, allow holds. Rows with a null entry, action or time are left out.
    """
    rank = F.array_position(F.array(F.lit("remove"), F.lit("block"), F.lit("allow")), F.col("action"))
    host, path = _host_and_path(F.col("entry"))
    known = changes.select(
        F.coalesce("list", F.lit("")).alias("list"), F.concat(host, path).alias("entry"), rank.alias("rank"), "changed_at"
    ).where("rank > 0 and entry != '' and changed_at is not null")
    last = known.groupBy("list", "entry", "changed_at").agg(F.max("rank").alias("rank"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "entry").orderBy("changed_at"))
    return (
        last.withColumn("until", following)
        .where("rank > 1")
        .select("list", "entry", (F.col("rank") == 2).alias("blocks"), F.col("changed_at").alias("since"), "until")
    )


def filter_captures(captures: DataFrame, intervals: DataFrame, key: str, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """One row per capture key: ``blocked``, and the entry and list that decided.

    The longest entry that held at the fetch time decides; of equal ones an allowing entry,
    then the list that sorts first. Without one, or without a URL or time, nothing is blocked.
    Repeated rows of one key give one row, decided over all their URLs.
    """
    captures = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched_at).alias("at"))
    # Captures of one URL and time are alike, and so are looked up once: this also thins busy hosts.
    looked_up = captures.select("url", "at").distinct().select("url", "at", F.explode(url_keys(F.col("url"))).alias("entry"))
    held = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    order = F.struct(F.length("entry").alias("size"), (~F.col("blocks")).alias("allows"))
    best = (
        looked_up.join(intervals, "entry")
        .where(held)
        .groupBy("url", "at")
        .agg(F.max(order).alias("top"), F.min_by(F.struct("entry", "list"), F.struct(-F.length("entry"), F.col("blocks"), "list")).alias("by"))
    )
    decided = captures.join(best, ["url", "at"], "left").groupBy("key")
    chosen = F.max(F.struct(F.col("top.size"), F.col("top.allows"), F.col("by.entry"), F.col("by.list"))).alias("c")
    return decided.agg(chosen).select(
        F.col("key").alias(key),
        F.coalesce(~F.col("c.allows"), F.lit(False)).alias("blocked"),
        F.col("c.entry").alias("entry"),
        F.col("c.list").alias("list"),
    )
