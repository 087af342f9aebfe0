"""Blocklists of URLs, applied as they stood when each page was fetched.

A list's dated entries switch hosts and URLs on and off. They become validity
intervals, and an as-of join finds for every capture the entries in force at its
fetch time. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host without user, port and trailing dot; empty if there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), r"\.+$", "")


def address(url: Column) -> Column:
    """Host and path, without scheme, port, query, fragment and closing slashes."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.concat(host(url), F.regexp_replace(path, "/+$", ""))


def targets(url: Column) -> Column:
    """All targets that cover a URL: its address, its host, and the domains above
    the host. Empty for null and for text without a host."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(host(url) != "", F.array_distinct(F.concat(F.array(address(url)), domains))).otherwise(F.array().cast("array<string>"))


def listed(target: Column) -> Column:
    """A list's target with its host in lower case. Paths keep their case, as in ``address``."""
    name = F.substring_index(target, "/", 1)
    return F.concat(F.lower(name), F.substr(target, F.length(name) + 1))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, target, valid_from, valid_to) from entries (list_name, target, listed_at, blocked).

    An entry holds until the next one of the same list and target; ``valid_to`` is
    null for the last. Of entries at the same time, a blocking one wins. Entries that
    repeat the state before them are merged into it. Entries without a target or time are void.
    """
    states = (entries.where("target is not null and listed_at is not null and blocked is not null")
              .groupBy("list_name", listed(F.col("target")).alias("target"), "listed_at").agg(F.max("blocked").alias("blocked")))
    history = Window.partitionBy("list_name", "target").orderBy("listed_at")
    changes = states.withColumn("before", F.lag("blocked", 1, False).over(history)).where("blocked != before")
    return (changes.withColumn("valid_to", F.lead("listed_at").over(history)).where("blocked")
            .select("list_name", "target", F.col("listed_at").alias("valid_from"), "valid_to"))


def entries_in_force(asked: DataFrame, intervals: DataFrame) -> DataFrame:
    """(list_name, target, at, entry) for every asked (target, at) and each list whose latest entry
    for the target, as of that time, still holds.

    Asked times and entries of a target go through one window for each day, which takes over
    the latest entry of the days before. A target that most captures ask for is thus spread
    over days, and no time meets more than one entry of a list.
    """
    key, entry = ["list_name", "target"], "struct<valid_from: timestamp, valid_to: timestamp>"
    wanted = asked.join(intervals.select(*key).distinct(), "target").select(*key, "at", F.lit(None).cast(entry).alias("entry"), F.lit(True).alias("asked"))
    listed_then = intervals.select(*key, F.col("valid_from").alias("at"), F.struct("valid_from", "valid_to").cast(entry).alias("entry"), F.lit(False).alias("asked"))
    events = wanted.unionByName(listed_then).withColumn("day", F.to_date("at"))
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = (events.groupBy(*key, "day").agg(F.max("entry").alias("entry"))
                .select(*key, F.col("day").cast("timestamp").alias("at"), F.max("entry").over(before).alias("entry"), F.lit(False).alias("asked"), "day"))
    so_far = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = events.unionByName(openings).select(*key, "at", "asked", F.max("entry").over(so_far).alias("entry"))
    holds = F.col("entry.valid_to").isNull() | (F.col("at") < F.col("entry.valid_to"))
    return latest.where(F.col("asked") & F.col("entry").isNotNull() & holds).drop("asked")


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """(key, url, fetched, blocked, matches) for every capture.

    ``matches`` lists the entries (list_name, target, valid_from) in force at the fetch
    time. Captures without a URL or time are not blocked. Repeated rows are judged once each.

    Distinct pairs of target and time are looked up, so a host with a third of all
    captures is joined once per fetch time and not once per capture.
    """
    rows = captures.select(F.col(key).alias(key), F.col(url).alias(url), F.col(fetched).alias(fetched))
    asked = rows.where(F.col(fetched).isNotNull()).select(F.col(fetched).alias("at"), F.explode(targets(F.col(url))).alias("target")).distinct()
    hits = entries_in_force(asked, validity_intervals(entries)).select(
        "target", "at", F.struct("list_name", "target", F.col("entry.valid_from").alias("valid_from")).alias("match"))
    found = (rows.select(url, fetched, F.explode(targets(F.col(url))).alias("target")).distinct()
             .join(hits.withColumnRenamed("at", fetched), ["target", fetched])
             .groupBy(url, fetched).agg(F.array_sort(F.collect_set("match")).alias("matches")))
    none = F.array().cast("array<struct<list_name: string, target: string, valid_from: timestamp>>")
    return (rows.join(found, [url, fetched], "left")
            .select(key, url, fetched, F.col("matches").isNotNull().alias("blocked"), F.coalesce("matches", none).alias("matches")))
