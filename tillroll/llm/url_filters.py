"""Judge URLs by host and path rules with a sorted sweep over reversed hosts.

A host is keyed by its labels in reverse, `blog.example.net` as `net.example.blog.`, so a
host and all its subdomains form one interval of keys.  Intervals of rules are nested or
disjoint.  Sorting rules and hosts together, the rule host that started last carries the
stack of all rules open at its start; entries whose interval has ended are popped, and what
is left applies to the host.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import range_of, split_points

# (verdict, host, path): the rule fits the host and its subdomains where the path starts so.
DEFAULT_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    """A short list of rules as a table (verdict, rule_host, rule_path)."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path"))
            for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _end(key: Column) -> Column:
    """First key after all subdomains: `/` is the character that follows `.`."""
    return F.concat(F.substring(key, F.lit(1), F.length(key) - 1), F.lit("/"))


def _stacks(rules: DataFrame) -> DataFrame:
    """Per rule host, its interval of keys and the rules open at its start, itself included."""
    own = rules.select(
        _key(_labels(F.translate("rule_host", UPPER, LOWER))).alias("start"),
        F.struct(
            F.length(F.concat("rule_host", "rule_path")).alias("size"),
            F.length("rule_host").alias("host_size"),
            F.col("verdict"),
            F.concat("rule_host", "rule_path").alias("rule"),
            F.col("rule_path").alias("path"),
            _end(_key(_labels(F.translate("rule_host", UPPER, LOWER)))).alias("end"),
        ).alias("entry"),
    )
    per_host = own.groupBy("start").agg(F.collect_set("entry").alias("entries"))
    labels = F.split(F.expr("substring(start, 1, length(start) - 1)"), r"\.")
    enclosing = per_host.select("start", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, 1, n))
    )).alias("outer"))
    return (
        enclosing.join(per_host.select(F.col("start").alias("outer"), "entries"), "outer")
        .groupBy("start").agg(F.flatten(F.collect_list("entries")).alias("stack"))
        .withColumn("end", _end(F.col("start")))
    )


def host_rules(hosts: DataFrame, rules: DataFrame, ranges: int = 128) -> DataFrame:
    """Rules that apply to each distinct host with any: (host, stack).

    The sweep runs in `ranges` ranges of keys.  Their borders come from a bounded sample of
    hosts and only balance the work; a rule is copied to every range that it reaches into.
    """
    keyed = hosts.select("host", _key(_labels(F.col("host"))).alias("key"))
    sample = keyed.orderBy(F.xxhash64("key"), "key").limit(ranges * 16).collect()
    points = split_points([row.key for row in sample], ranges)
    stacks = _stacks(rules)
    starts = stacks.select(
        F.explode(F.sequence(range_of(F.col("start"), points), range_of(F.col("end"), points))).alias("range"),
        F.col("start").alias("key"), F.lit(None).cast("string").alias("host"), "stack",
    )
    points_to_judge = keyed.select(
        range_of(F.col("key"), points).alias("range"), "key", "host",
        F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"),
    )
    sweep = Window.partitionBy("range").orderBy("key", F.col("host").isNotNull())
    swept = starts.unionByName(points_to_judge).withColumn(
        "open", F.last("stack", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    )
    still_open = F.filter("open", lambda entry: entry["end"] > F.col("key"))
    return swept.where(F.col("host").isNotNull() & (F.size(still_open) > 0)).select(
        "host", still_open.alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest fitting rule and the verdict for every page.

    Args:
        pages: page_id and url; other columns are ignored.
        rules: verdict, rule_host and rule_path, as `rule_table` makes them.
        default: the verdict where no rule fits.

    Returns page_id, host, path, rule (null where none fits) and verdict.  A null url, or one
    without `://`, has an empty host and path and gets the default.  Length is that of host
    and path together; of equally long rules the longer host wins, then `block`.  Repeated
    rows are judged alike and all returned; no rules or no pages are fine.

    Only distinct hosts are swept.  The verdicts then meet the pages in a join on the host,
    in which Spark splits the partition of a very frequent host.
    """
    parts = pages.select(
        "page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"),
    )
    stacks = host_rules(parts.select("host").distinct(), rules)
    fitting = F.filter("stack", lambda entry: F.startswith(F.col("path"), entry["path"]))
    best = F.array_max(F.transform(fitting, lambda entry: F.struct(
        entry["size"], entry["host_size"], entry["verdict"], entry["rule"])))
    return parts.join(stacks, "host", "left").withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judge_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every url of the `pages` table by the default rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rule_table(spark))
