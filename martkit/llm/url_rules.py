"""URL filtering: judge urls by allow and block rules on hosts and path prefixes.

A rule (host, path) fits its host and every subdomain, if the url's path starts with the rule's
path; the longest fitting rule wins. Rules and urls are merged in key order: a key is a host with its
labels reversed, then the path, so a rule covers one interval of keys. Where an interval opens, its
rule becomes the active one; where it closes, the rule around it is active again. Each url then takes
the rule that is active at its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From after the first `://` to `/`, `?`, `#` or the end, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty if there is no `://`."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    # A space sorts before every character of a host name and ends the host part of the key.
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(" "), path)


def _rule_events(rules: DataFrame) -> DataFrame:
    """Where each rule opens and closes, with the rule that is active from there on."""
    rules = (
        rules.where("host is not null")
        .select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(_key(F.split("host", r"\."), F.col("path")).alias("key"), F.struct("host", "path", "verdict").alias("rule"))
    )
    inner = rules.select("key", F.explode(F.sequence(F.lit(0), F.length("key") - 1)).alias("n"))
    inner = inner.select("key", F.substring("key", F.lit(1), F.col("n")).alias("outer_key"))
    around = (
        inner.join(rules.select(F.col("key").alias("outer_key"), F.col("rule").alias("outer_rule")), "outer_key")
        .groupBy("key")
        .agg(F.max_by("outer_rule", F.length("outer_key")).alias("outer_rule"))
    )
    opens = rules.select(F.encode("key", "utf-8").alias("at"), "rule")
    # No text holds the byte FF, so key + FF comes right after everything that starts with the key.
    closes = rules.join(around, "key", "left").select(
        F.concat(F.encode("key", "utf-8"), F.lit(b"\xff")).alias("at"), F.col("outer_rule").alias("rule")
    )
    return opens.union(closes)


def judge_urls(urls: DataFrame, rules: DataFrame, lanes: int | None = None, default: str = "allow") -> DataFrame:
    """One row per distinct non-null url: url, host, path, rule and verdict.

    `rules` has host, path and verdict; a null path counts as empty, rules with a null host are
    skipped, and of rules equal in host and path the greater verdict (block over allow) holds. `rule`
    is the winner as host and path, null if none fits; the verdict is then `default`. The longest rule
    is the one with the longest host, then the longest path. Other columns are ignored.

    The sweep runs in `lanes` (default: the session's shuffle partitions) that each see all rules and
    an equal share of the urls by hash, so a host with most of the urls is spread like any other.
    """
    lanes = lanes or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = urls.where("url is not null").select("url").distinct()
    parts = parts.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    # A url is looked up under its host and under each domain above it.
    keys = parts.select("url", "host", "path", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("level")).select(
        F.pmod(F.xxhash64("url"), F.lit(lanes)).alias("lane"),
        F.encode(_key(F.slice(labels, F.col("level"), F.size(labels)), F.col("path")), "utf-8").alias("at"),
        F.lit(1).alias("kind"),
        F.struct("url", "host", "path", "level").alias("page"),
    )
    events = _rule_events(rules).select(
        F.explode(F.expr(f"sequence(0L, {lanes - 1}L)")).alias("lane"),
        "at",
        F.lit(0).alias("kind"),
        F.struct("rule").alias("event"),
    )
    order = Window.partitionBy("lane").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    active = F.last("event", ignorenulls=True).over(order)["rule"]
    best = F.max_by("rule", F.when(F.col("rule").isNotNull(), -F.col("page.level")))
    return (
        keys.unionByName(events, allowMissingColumns=True)
        .withColumn("rule", active)
        .where("kind = 1")
        .groupBy("page.url", "page.host", "page.path")
        .agg(best.alias("best"))
        .select(
            "url",
            "host",
            "path",
            F.concat("best.host", "best.path").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per row of `pages`: page_id, host, path, rule and verdict of its url.

    A null url has an empty host and path, no rule and the default verdict.
    """
    judged = judge_urls(pages, rules, default=default)
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id",
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
