"""URL filtering with nested host and path rules, implemented as a sort-merge range join.

With its labels reversed, ``com.example.`` is a prefix of all its subdomains, and all keys with a
given prefix form one interval of the sort order. Such intervals are either nested or disjoint.
URLs and interval endpoints are sorted together and scanned in a single sweep: a start pushes its
rule onto a stack, an end pops it, and a URL reads the top. One sweep over hosts finds each URL's
enclosing domains that have rules, and a second over those domains' paths finds the matching rules.
Only built-in functions are used and the rules are never broadcast, so the rules table can be as
large as the URL table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.llm.frames import join_skewed, keep, sample
from pricepanel.runtime import cpu_bound_task_count

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
_RANGES_PER_TASK = 4
_MAX_RANGES = 1 << 14
_SAMPLES_PER_RANGE = 4
_MAX_BOUND_BYTES = 512


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules table for ``apply_url_rules`` from a short list of (verdict, host, path)."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    array_type = "array<struct<verdict string, host string, path string>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(rules_array.cast(array_type))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to ``pages`` (``page_id``, ``url``).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A row of ``rules`` (``verdict``, ``host``, ``path``) matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest rule wins, with ties broken by the longer host.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A rule listed as both allow
    and block resolves to block, a null path matches all paths, and rules without a host or verdict
    are ignored. URLs are never truncated. Every input row is returned exactly once, even with
    duplicate or null rows or ids, or with no rules. Empty input produces empty output.
    """
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": _lower_ascii(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    rules = _normalize_rules(rules)
    host_paths = keep(parsed_pages.select("host", "path").distinct())
    best_rules = _select_best_rules(keep(_match_rule_domains(host_paths, rules)), rules)
    joined = join_skewed(
        parsed_pages, best_rules, ["host", "path"], ["page_id", "url"], "left"
    )
    page_cols = [
        F.col("`{}`".format(name.replace("`", "``"))) for name in parsed_pages.columns
    ]
    return joined.select(
        *page_cols, "rule", F.ifnull("verdict", F.lit(default)).alias("verdict")
    )


def _extract_url_part(group: int) -> Column:
    return F.ifnull(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reversed_domain_key(host: Column) -> Column:
    """Reverse a host's labels, e.g. ``www.example.com`` to ``com.example.www.``.

    The trailing dot prevents the prefix ``com.example.`` from matching ``com.examples.``.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _lower_ascii(F.col("host")).alias("host"),
            F.ifnull("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _reversed_domain_key(F.col("host")))
    )


def _match_rule_domains(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each (host, path) with the most specific ``domain`` that has rules, and its parents."""
    probes = host_paths.withColumn(
        "key", F.concat(_reversed_domain_key(F.col("host")), "path")
    )
    domains = rules.selectExpr("domain AS prefix", "domain AS top").distinct()
    ancestors_sql = "transform(sequence(1, regexp_count(top, '[.]')), n -> substring_index(top, '.', n))"
    return (
        join_longest_prefix(probes, domains)
        .selectExpr("host", "path", f"explode({ancestors_sql}) AS domain")
        .withColumn("domain", F.concat("domain", F.lit(".")))
    )


def _select_best_rules(domain_matches: DataFrame, rules: DataFrame) -> DataFrame:
    # Salt the key with the host's hash to avoid skew when many hosts share a domain and path.
    # "#" is a safe separator because URL paths never contain it.
    salted_key = F.concat("domain", "path", F.lit("#"), F.hex(F.hash("host")))
    rule = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule), F.length("host"), rule.alias("rule"), "verdict"
    )
    intervals = rules.filter(~rule.contains("#")).select(
        F.concat("domain", "path").alias("prefix"), ranked_rule.alias("top"), "path"
    )
    # Any other path would be mistaken for a subdomain prefix, and cannot match a URL anyway.
    intervals = intervals.filter("path = '' OR path LIKE '/%'").drop("path")
    return (
        join_longest_prefix(domain_matches.withColumn("key", salted_key), intervals)
        .groupBy("host", "path")
        .agg(F.max("top").alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def join_longest_prefix(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner-join each probe's ``key`` to its longest ``prefix`` in ``intervals``, adding ``top``.

    Prefixes must be distinct. The key space is split into ranges of roughly equal size, each swept
    independently; an interval is pushed and popped in every range it overlaps. The stack height is
    a running sum, and the top of the stack is the last value pushed at that height.
    """
    probes = probes.withColumn("key", F.col("key").cast("binary"))
    # UTF-8 never contains the byte FF, so this end sorts after all keys with the prefix.
    intervals = intervals.selectExpr(
        "binary(prefix) AS start", "concat(binary(prefix), X'FF') AS end", "top"
    )
    bounds = _sample_range_bounds(probes.select("key").union(intervals.select("start")))
    range_ids = F.sequence(
        _range_partition_id("start", bounds), _range_partition_id("end", bounds)
    )
    interval_events = intervals.withColumn("range", F.explode(range_ids)).selectExpr(
        "range", "stack(2, start, 1, top, end, -1, NULL) AS (key, step, top)"
    )
    probe_events = probes.withColumns(
        {"range": _range_partition_id("key", bounds), "step": F.lit(0)}
    )
    running_window = Window.orderBy("key", F.desc("step")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        probe_events.unionByName(interval_events, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(running_window.partitionBy("range")))
        .withColumn(
            "top",
            F.last("top", True).over(running_window.partitionBy("range", "height")),
        )
        .filter("step = 0 AND height > 0")
        .drop("key", "range", "step", "height")
    )


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    """Sample bounds that split the keys evenly. They affect load balancing but not the result."""
    n_ranges = min(
        _RANGES_PER_TASK * cpu_bound_task_count(keys.sparkSession), _MAX_RANGES
    )
    sampled_keys = sample(keys, _SAMPLES_PER_RANGE * n_ranges, "key")
    prefixes = sampled_keys.select(F.substring("key", 1, _MAX_BOUND_BYTES)).collect()
    return sorted({bytes(prefix) for (prefix,) in prefixes})[::_SAMPLES_PER_RANGE] or [
        b""
    ]


def _range_partition_id(key_col: str, bounds: list[bytes]) -> Column:
    """Return the number of bounds less than or equal to the key, using binary search."""
    bounds_sql = ", ".join(f"X'{bound.hex()}'" for bound in bounds)
    strides_sql = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    return F.expr(
        f"aggregate(array({strides_sql}), 0, (at, stride) -> "
        f"IF(get(array({bounds_sql}), at + stride - 1) <= {key_col}, at + stride, at))"
    )
