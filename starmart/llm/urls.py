"""Block lists applied as they stood when each page was fetched.

Dated additions and removals of list entries become intervals of validity. A
capture is judged by the entries for its host or any parent domain that were in
force at its fetch time, so a page is neither kept nor dropped by a later edit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import staged

HOST = r"^\s*[a-z][a-z0-9+.\-]*://(?:[^/?#@\s]*@)?([^/?#:\s]+)"


def host(url: str):
    """The lower-case host of a URL column, without a final dot; null where there is none."""
    found = F.rtrim(F.regexp_extract(F.lower(F.col(url)), HOST, 1), F.lit("."))
    return F.when(found != "", found)


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``list, domain, since, until`` from dated edits of block lists.

    ``entries`` has ``list``, ``domain``, ``listed`` (true for an addition, false
    for a removal) and ``at``. An interval holds its start but not its end; an
    open one ends as null. Of edits at the same time the addition counts, and
    edits with a null in any column are left out.
    """
    edits = entries.select("list", F.lower("domain").alias("domain"), "at", "listed").dropna()
    edits = edits.groupBy("list", "domain", "at").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("list", "domain").orderBy("at")
    edits = edits.withColumn("was", F.lag("listed", 1, False).over(history)).where("listed <> was")
    edits = edits.withColumn("until", F.lead("at").over(history))
    return edits.where("listed").select("list", "domain", F.col("at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``blocked`` and ``blocked_by``, the entries in force at the fetch.

    Each different host is matched with the lists once; captures then look up
    the intervals of their host, so a host with very many captures costs no
    more than its rows. Columns of these names are replaced. A null or
    unreadable URL and a null time match nothing.
    """
    named = captures.select(F.struct("*").alias("row"), host(url).alias("host"), F.col(fetched_at).alias("at"))
    parts = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    hosts = named.select("host").where("host is not null").distinct()
    hosts = hosts.select("host", F.explode(parents).alias("domain"))
    known = hosts.join(validity(entries), "domain").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("list", "domain", "since", "until"))).alias("history"))
    found = named.join(staged(known, "url-history"), "host", "left")
    at = F.col("at")
    active = F.filter("history", lambda x: (x["since"] <= at) & (x["until"].isNull() | (at < x["until"])))
    active = F.coalesce(active, F.array().cast("array<struct<list:string,domain:string,since:timestamp,until:timestamp>>"))
    kept = [F.col("row")[c].alias(c) for c in captures.columns if c not in ("host", "blocked", "blocked_by")]
    return found.withColumn("blocked_by", active).select(
        *kept, "host", (F.size("blocked_by") > 0).alias("blocked"), "blocked_by")
