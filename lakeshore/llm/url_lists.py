"""Allow and block lists as they stood when a page was fetched.

List entries are dated: from its date on, a pattern is blocked, allowed, or no
longer listed (``clear``). The entries of a pattern become intervals, and an
as-of join finds for each capture the entries that were active at its fetch
time. The most specific pattern decides.

A pattern is a host (``example.org``, which covers its subdomains) or a host and
the start of a path (``example.org/shop``, which covers ``/shop`` and what lies
below it on just that host). Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Captures of one popular pattern are dealt to so many tasks.
SPREAD = 16


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port or a final dot."""
    return F.lower(F.regexp_extract(
        url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[:/?#\s]|$)", 1))


def url_path(url: Column) -> Column:
    """Path of an absolute URL without query, fragment or final slashes."""
    return F.regexp_replace(F.regexp_extract(
        url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(/[^?#\s]*)", 1), "/+$", "")


def _pattern(text: Column) -> Column:
    """A list's pattern in the form that captures are looked up by."""
    bare = F.regexp_replace(F.trim(text), r"^[A-Za-z][A-Za-z0-9+.\-]*://|/+$", "")
    host = F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"^\*?\.|\.$", "")
    return F.concat(host, F.regexp_extract(bare, "(/.*)$", 1))


def active_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``action``, ``since`` and ``until`` (null: still active) from
    dated ``entries`` with ``pattern``, ``action`` and ``listed_at``.

    Of entries for one pattern and time, ``block`` goes before ``allow`` before
    ``clear``. Other actions and entries without pattern or time are ignored.
    """
    strength = F.array_position(F.array(*map(F.lit, ("clear", "allow", "block"))), F.col("action"))
    dated = (entries.select(_pattern(F.col("pattern")).alias("pattern"), strength.alias("strength"),
                            F.col("listed_at").alias("since"))
             .where("strength > 0 and since is not null and pattern != ''")
             .groupBy("pattern", "since").agg(F.max("strength").alias("strength")))
    until = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return (dated.withColumn("until", until).where("strength > 1")
            .select("pattern", F.when(F.col("strength") == 3, "block").otherwise("allow").alias("action"),
                    "since", "until"))


def _candidates(url: Column, labels: int, folders: int) -> Column:
    """Every pattern that covers ``url``: its host, the domains above it, and the
    starts of its path; no longer than the longest pattern of the list."""
    host, path = url_host(url), url_path(url)
    parts = F.split(host, r"\.")
    n = F.size(parts)
    domains = F.transform(
        F.sequence(F.lit(1), F.least(n, F.lit(labels))),
        lambda i: F.array_join(F.slice(parts, n - i + 1, i), "."))
    steps = F.slice(F.split(path, "/"), 2, max(folders, 1))
    below = F.when((path != "") & F.lit(folders > 0), F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1))),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(
        domains, F.array(host), F.coalesce(below, F.array().cast("array<string>")))))


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """Add ``action`` (``block``, ``allow`` or null), and the ``pattern`` and
    ``listed_at`` of the deciding entry, to every capture.

    An entry counts from its own time on. A path goes before a host and a longer
    pattern before a shorter one. Captures without time or host match nothing.
    """
    rules = active_intervals(entries)
    longest = rules.agg(
        F.max(F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))),
        F.max(F.size(F.split("pattern", "/")) - 1)).first()
    labels, folders = longest[0] or 1, longest[1] or 0
    asked = captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("at")).where(
        "url is not null and at is not null").distinct()
    looked_up = (asked.withColumn("pattern", F.explode(_candidates(F.col("url"), labels, folders)))
                 .withColumn("part", F.pmod(F.xxhash64("url", "at"), F.lit(SPREAD))))
    dealt = rules.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    rank = F.struct(F.contains("pattern", F.lit("/")).alias("path"), F.length("pattern").alias("length"),
                    "pattern", "action", "since")
    decided = (looked_up.join(dealt, ["pattern", "part"])
               .where("at >= since and (until is null or at < until)")
               .groupBy("url", "at").agg(F.max(rank).alias("rule"))
               .select(F.col("url").alias("rule_url"), F.col("at").alias("rule_at"), "rule"))
    new = {"action": "rule.action", "pattern": "rule.pattern", "listed_at": "rule.since"}
    kept = [captures[c] for c in captures.columns if c.lower() not in new]
    return (captures.join(decided, (captures[url_col] == decided["rule_url"])
                          & (captures[time_col] == decided["rule_at"]), "left")
            .select(*kept, *[F.col(c).alias(name) for name, c in new.items()]))
