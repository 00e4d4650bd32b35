"""Apply URL allow and block rules with a sort-merge range join.

Reversing its host turns a rule into a prefix (``org.example/es/``), i.e. an interval of sorted
keys. Each URL gets a probe key for its host and for each parent domain. Probes and rules are range
partitioned and sorted together, then a single sweep with a stack of open intervals finds each
probe's innermost rule. Nothing is broadcast, so the rule table can be as large as the URL table.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.steps import stored

SAMPLED_KEYS_PER_RANGE = 20
RANGES_PER_PARTITION = 4
BOUND_CHARS = 256

# Maximum number of labels in a domain name.
MAX_LABELS = 127


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, including any user and
    port, with ASCII letters lowercased. The path then runs to ``?``, ``#`` or the end. Both are
    empty if the URL is null or has no ``://``. Duplicate rows and null ids are evaluated normally.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or its
    subdomains by path prefix; a null path is treated as empty. The longest rule takes precedence,
    with ties broken by the longer host, then by ``block``. If no rule matches, ``rule`` is null and
    the verdict is ``default``. Rules without a host or a verdict are ignored.
    """
    intervals = stored(_rule_intervals(rules))
    depths = [row.depth for row in intervals.select("depth").distinct().collect()]
    probes = _probe_keys(
        stored(pages.select("page_id", *split_url("url"))), sorted(depths)
    )
    range_udf = _make_range_partitioner(
        _bounds(probes.select("key").union(intervals.select("key")))
    )
    combined = probes.unionByName(
        intervals.drop("depth"), allowMissingColumns=True
    ).withColumn("range", F.explode(range_udf("key", F.col("rule").isNotNull())))
    sorted_keys = combined.repartition("range").sortWithinPartitions(
        "range", "key", F.asc_nulls_last("verdict")
    )
    matches = sorted_keys.mapInArrow(
        _match_innermost_rules, sorted_keys.drop("range", "key").schema
    )

    precedence = F.struct(F.length("rule"), "host_length", "verdict", "rule")
    best_matches = matches.groupBy("page_id", "host", "path").agg(
        F.max(precedence).alias("best"),
        F.count_if("is_own_host").cast("int").alias("rows"),
    )
    return best_matches.withColumn(
        "best", F.explode(F.array_repeat("best", F.col("rows")))
    ).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def split_url(url_col: str) -> tuple[Column, Column]:
    """Extract ``host`` and ``path`` from a URL column."""
    host, path = (
        F.coalesce(F.regexp_extract(url_col, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _sort_key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), "path")


def _rule_intervals(rules: DataFrame) -> DataFrame:
    """Return the distinct valid rules, each with the start ``key`` of its interval."""
    normalized_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    valid_rules = normalized_rules.where(
        (F.col("host") != "")
        & ~F.col("host").rlike("[/?#]")
        & ~F.col("path").rlike("[?#]")
        & F.col("verdict").isNotNull()
    )
    return (
        valid_rules.select(
            _sort_key(_reversed_labels()).alias("key"),
            F.concat("host", "path").alias("rule"),
            F.length("host").alias("host_length"),
            "verdict",
            F.size(_reversed_labels()).alias("depth"),
        )
        .where(F.col("depth") <= MAX_LABELS)
        .distinct()
    )


def _probe_keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build a probe ``key`` for each URL's host and each parent domain at a depth used by a rule.

    Keys are salted so that duplicates of a URL can spread across ranges, which reduces skew.
    """
    labels = _reversed_labels()
    parent_depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth < F.size(labels)
    )
    exploded = urls.withColumn(
        "depth", F.explode(F.array_append(parent_depths, F.size(labels)))
    )
    salt = F.hash("page_id", F.spark_partition_id()).bitwiseAND(0xFFFF)
    return exploded.select(
        *urls.columns,
        (F.col("depth") == F.size(labels)).alias("is_own_host"),
        F.concat(
            _sort_key(F.slice(labels, 1, F.col("depth"))), F.lit("#"), F.hex(salt)
        ).alias("key"),
    )


def _bounds(keys: DataFrame) -> list[str]:
    """Sample boundaries for roughly equal-sized key ranges. They only affect load balancing."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * RANGES_PER_PARTITION * SAMPLED_KEYS_PER_RANGE
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0)
    sorted_keys = sorted(
        key for (key,) in sample.select(F.left("key", F.lit(BOUND_CHARS))).collect()
    )
    return sorted_keys[SAMPLED_KEYS_PER_RANGE::SAMPLED_KEYS_PER_RANGE]


def _make_range_partitioner(bounds: list[str]):
    """Build a UDF that maps a probe to its range, or a rule to all ranges its interval overlaps."""

    def find_overlapping_ranges(key: str, is_rule: bool) -> list[int]:
        first = bisect_right(bounds, key)
        last = (
            bisect_right(bounds, key, key=lambda bound: bound[: len(key)])
            if is_rule
            else first
        )
        return list(range(first, last + 1))

    @F.pandas_udf("array<int>")
    def assign_ranges(keys: pd.Series, is_rule: pd.Series) -> pd.Series:
        return pd.Series(map(find_overlapping_ranges, keys, is_rule))

    return assign_ranges


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each probe to its innermost open rule, dropping unmatched parent-domain probes."""
    rule_cols = ("rule", "host_length", "verdict")
    rule_stack: list[tuple[str, tuple]] = []
    for batch in batches:
        row_indices, matches = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "is_own_host", *rule_cols)
        )
        for row_idx, (key, is_own_host, *rule) in enumerate(zip(*columns)):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if is_own_host is None:
                rule_stack.append((key, rule))
            elif rule_stack or is_own_host:
                row_indices.append(row_idx)
                matches.append(rule_stack[-1][1] if rule_stack else rule)
        if row_indices:
            urls = batch.drop_columns(["range", "key"]).take(row_indices)
            data = dict(zip(urls.schema.names, urls.columns)) | dict(
                zip(rule_cols, zip(*matches))
            )
            yield pa.record_batch(data, schema=urls.schema)
