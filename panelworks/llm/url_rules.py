"""Allow and block rules for web addresses by a sort-merge range join.

An address has one key for its host and each parent domain: the labels of
that domain in reverse order, then the path.  A rule is such a key too, and
fits exactly the keys that begin with it: an interval of the sorted keys.
Intervals of prefixes are nested or apart, so one sweep over the sorted keys
knows the innermost rule at every point: where an interval begins its rule
goes on top of the stack, where it ends the rule around it comes back.  The
work is in native column expressions, and the rules may be as many as the
addresses.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.rows import stored


def host_of(url: Column) -> Column:
    """Host of an address, A-Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path of an address, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _reversed(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _events(rules: DataFrame) -> DataFrame:
    """Points of the sorted keys at which the innermost rule changes: (at, kind, top)."""
    slash = F.instr("rule", "/")
    host = F.expr("substring(rule, 1, instr(rule, '/') - 1)")
    keyed = (
        rules.where(slash > 0)
        .select(
            "rule",
            "verdict",
            F.concat(F.array_join(_reversed(host), "."), F.expr("substring(rule, instr(rule, '/'))")).alias("key"),
        )
        .groupBy("key")
        .agg(F.max(F.struct("verdict", "rule")).alias("top"))
    )
    # The rule around another has the longest key that is a proper prefix of its key.
    around = (
        keyed.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
        .where(F.col("n") < F.length("key"))
        .select(F.col("key").alias("inner"), F.expr("substring(key, 1, n)").alias("key"))
        .join(keyed, "key")
        .groupBy("inner")
        .agg(F.max_by("top", F.length("key")).alias("outer"))
    )
    ends = keyed.join(around, keyed["key"] == around["inner"], "left")
    # No UTF-8 text contains the byte FF: it sorts after everything that begins with the key.
    return keyed.select(F.col("key").cast("binary").alias("at"), F.lit(0).alias("kind"), F.struct("top").alias("event")).union(
        ends.select(
            F.concat(keyed["key"].cast("binary"), F.lit(b"\xff")), F.lit(0), F.struct(F.col("outer").alias("top"))
        )
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every address the verdict of the longest rule that fits it.

    ``pages`` has page_id (unique) and url; ``rules`` has rule (``host/path``)
    and verdict.  A rule fits its host and all subdomains if the path begins
    with that of the rule.  Of equally long rules the last verdict in
    alphabetical order holds, so ``block`` wins over ``allow``.  Returns page_id, host,
    path, rule (null if none fits) and verdict (``default`` if none fits); a
    null address, or one without ``://``, has an empty host and path.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = _reversed(F.col("host"))
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), ".")
    )
    keys = split.select(
        "page_id", "host", "path", F.posexplode(domains).alias("level", "domain")
    ).select(
        F.concat("domain", "path").cast("binary").alias("at"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("struct<top:struct<verdict:string,rule:string>>").alias("event"),
        "page_id", "host", "path",
    )
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # page_id in the order lets one address that very many pages share lie in several parts.
    swept = stored(
        keys.unionByName(_events(rules), allowMissingColumns=True)
        .repartitionByRange(parts, "at", "kind", "page_id")
        .withColumn("part", F.spark_partition_id())
    )
    order = F.struct("at", "kind")
    last = swept.where("kind = 0").groupBy("part").agg(F.max_by("event", order).alias("event"))
    parts_seen = swept.select("part").distinct().join(last, "part", "left")
    # One row per part: what is on top of the stack where the part begins.
    carried = parts_seen.select(
        "part",
        F.last("event", ignorenulls=True)
        .over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"),
    )
    within = Window.partitionBy("part").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    top = F.coalesce(F.last("event", ignorenulls=True).over(within), F.col("carried"))["top"]
    return (
        swept.join(F.broadcast(carried), "part")
        .withColumn("top", top)
        .where("kind = 1")
        .groupBy("page_id", "host", "path")
        .agg(F.max(F.struct(F.length("top.rule").alias("length"), "top.verdict", "top.rule")).alias("top"))
        .select(
            "page_id", "host", "path", F.col("top.rule").alias("rule"),
            F.coalesce("top.verdict", F.lit(default)).alias("verdict"),
        )
    )
