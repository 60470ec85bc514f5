"""Classify URLs against allow and block rules using a sort-merge range join.

Reversing the host labels turns `blog.example.org/a` into `org.example.blog.//a`, so each rule
covers one key interval: the keys prefixed by its own. Rules and URLs are sorted together, and a
sweep tracks the active rules on a stack of nested intervals. Neither side is broadcast, so a list
of many millions of rules costs no more than sorting it.

A rule with a path applies to that path on every subdomain, which is not a contiguous interval. Each
URL is therefore also looked up under every parent domain whose label count matches a path rule's.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybook.llm.batches import to_object_array
from waybook.llm.columns import partition_point, id_column, literal_array, text_column
from waybook.operators.frames import get_shuffle_partitions, union_by_name

VERDICTS = ("allow", "block")
SAMPLED_KEYS_PER_SLICE = 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ["page_id", "host", "path"]
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "depth": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the `host`, `path`, `rule` and `verdict` for each row of `pages` (`page_id`, `url`).

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. A row
    of `rules` (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a
    prefix of the URL's. The longest rule takes precedence, then the one with more labels, then
    "block". If no rule matches, `rule` is null and the verdict is `default`.

    A url that is null or lacks `://` has an empty host and path and matches nothing. Null ids and
    duplicate rows are preserved. A rule with a null path matches every path. Rules with no host or
    with a verdict other than allow or block are ignored. Either table may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    intervals = _build_rule_intervals(rules)
    depths = intervals.filter("has_path").agg(F.collect_set("match.depth")).first()[0]
    probes = _build_lookup_keys(pages, sorted(depths))

    bounds = literal_array(_compute_range_bounds(probes), "STRING")
    key = F.col("key")
    first_slice = partition_point(bounds, lambda bound: bound <= key)
    last_slice = partition_point(
        bounds, lambda bound: (bound <= key) | bound.startswith(key)
    )
    # Replicate each rule to every slice it overlaps, so each sweep starts with all active rules.
    probes_and_rules = union_by_name(
        [
            probes.withColumn("slice", first_slice),
            intervals.select(
                "key",
                "match",
                F.explode(F.sequence(first_slice, last_slice)).alias("slice"),
            ),
        ]
    )
    matches = (
        probes_and_rules.repartition("slice")
        .sortWithinPartitions("key")
        .mapInArrow(
            _sweep,
            probes_and_rules.select(
                *_PAGE_COLUMNS, "is_whole", "match"
            ).schema.toNullable(),
        )
    )
    return (
        matches.groupBy(_PAGE_COLUMNS)
        .agg(F.max("match").alias("match"), F.count_if("is_whole").alias("rows"))
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))
        .select(
            *_PAGE_COLUMNS,
            "match.rule",
            F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Build each valid rule's `key` and `match` struct, whose fields are in precedence order."""
    host = _ascii_lower(text_column("host"))
    path = text_column("path")
    labels = _reversed_labels(host)
    rule = F.concat(host, path)
    match = F.struct(
        F.length(rule).alias("length"),
        F.size(labels).alias("depth"),
        "verdict",
        rule.alias("rule"),
    )
    key = F.concat(
        _host_key(labels), F.when(path != "", F.concat(F.lit("/"), path)).otherwise("")
    )
    is_valid = (
        host.rlike("^[^/?#]+$") & ~path.contains("#") & F.col("verdict").isin(*VERDICTS)
    )
    return rules.filter(is_valid).select(
        key.alias("key"), match.alias("match"), (path != "").alias("has_path")
    )


def _build_lookup_keys(pages: DataFrame, depths: list[int]) -> DataFrame:
    """Build the lookup keys for each page; `is_whole` marks the key for the full host name."""
    url = text_column("url")
    parsed = pages.select(
        id_column("page_id").alias("page_id"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("labels", _reversed_labels(F.col("host")))
    host_depth = F.size("labels")
    parent_depths = F.filter(
        literal_array(depths, "INT"), lambda depth: depth < host_depth
    )
    host_key = _host_key(F.slice("labels", 1, F.col("depth")))
    # Salt the key to spread a hot URL across slices. Rules never match past the "#".
    key = F.concat(host_key, F.lit("/"), "path", F.lit("#"), F.hex(F.hash("page_id")))
    return parsed.withColumn(
        "depth", F.explode(F.array_append(parent_depths, host_depth))
    ).select(
        *_PAGE_COLUMNS,
        key.alias("key"),
        (F.col("depth") == host_depth).alias("is_whole"),
    )


def _compute_range_bounds(probes: DataFrame) -> list[str]:
    """Sample range bounds that split the probes evenly. They affect partitioning, not results."""
    sample_size = get_shuffle_partitions(probes.sparkSession) * SAMPLED_KEYS_PER_SLICE
    sample = probes.select("key").sample(
        min(1.0, sample_size / max(1, probes.count())), seed=0
    )
    keys = sorted(row.key for row in sample.collect())
    return keys[SAMPLED_KEYS_PER_SLICE::SAMPLED_KEYS_PER_SLICE]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each probe to the best active rule. Each stack entry stores the running best match."""
    active_rules: list[tuple[str, tuple]] = []
    for batch in batches:
        probe_mask = batch["match"].is_null()
        rules = iter(batch["match"].drop_null().to_pylist())
        matches = []
        for key, is_probe in zip(
            to_object_array(batch["key"]), to_object_array(probe_mask)
        ):
            while active_rules and not key.startswith(active_rules[-1][0]):
                active_rules.pop()
            best_match = active_rules[-1][1] if active_rules else None
            if is_probe:
                matches.append(best_match)
            else:
                match = tuple(next(rules).values())
                active_rules.append((key, max(match, best_match or match)))
        probes = batch.select([*_PAGE_COLUMNS, "is_whole"]).filter(probe_mask)
        yield probes.append_column("match", pa.array(matches, _MATCH_TYPE))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _host_key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))
