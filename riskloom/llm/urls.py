"""URL allowlist and blocklist matching using Safe Browsing-style hash prefix lookups.

Each URL is expanded into lookup keys that combine a host suffix with a path prefix. The keys are
first joined against four-byte prefixes of the rule digests, a table that stays small even for very
long lists. The few candidates are verified against the full digest, and the longest match wins.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from riskloom.errors import DataError, JobError
from riskloom.llm.documents import aggregate_for_skew_join, unpack_rows
from riskloom.operators.joins import semi_join, broadcast_if_small
from riskloom.runtime import materialize
from riskloom.schema import require_columns

VERDICTS = ("allow", "block")
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _digest(host: Column, path: Column) -> Column:
    """Hash a host and path with SHA-256. "?" is a safe delimiter as no URL host contains it."""
    return unhex(sha2(concat(host, lit("?"), path), 256))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first "://", and the path up to "?" or "#"."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's `digest`, host label count, path length and `match` precedence key."""
    require_columns(rules, ["verdict", "host", "path"], "the table of URL rules")
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    match = struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        concat(host, path).alias("rule"),
    )
    return rules.filter("host != '' and verdict is not null").select(
        _digest(host, path).alias("digest"),
        _count_host_labels(host).alias("labels"),
        length(path).alias("path_length"),
        match.alias("match"),
    )


def _build_lookup_keys(
    parsed_urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return a `digest` per host suffix and path prefix pair, limited to sizes used by rules."""

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(lit(sizes).cast("array<int>"), lambda size: size <= max_size)
        )

    return (
        parsed_urls.select("host", "path")
        .withColumn(
            "labels", explode_sizes(label_counts, _count_host_labels(col("host")))
        )
        .withColumn("suffix", expr("substring_index(host, '.', -labels)"))
        .withColumn("length", explode_sizes(path_lengths, length("path")))
        .select(
            "host",
            "path",
            _digest(col("suffix"), left("path", "length")).alias("digest"),
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, the matched `rule` and the `verdict`.

    A rule (`RULE_SCHEMA`) matches its host and all subdomains if its path is a prefix of the URL's
    path. The longest rule wins; ties go to the longer host, then to "block". If no rule matches,
    `rule` is null and the verdict is `default`.

    A null URL, or one without "://", has an empty host and path. A null rule path is treated as
    empty, and rules without a host or verdict are ignored. Duplicate rows are preserved, as are
    other columns unless they share a name with the four added ones. Empty `pages` returns no rows;
    empty `rules` gives every row the default verdict.
    """
    require_columns(pages, ["url"], "the table of pages")
    if default not in VERDICTS:
        raise JobError(f"the default verdict must be one of {', '.join(VERDICTS)}")
    compiled = materialize(_compile_rules(rules))
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    label_counts, path_lengths, invalid_verdict = compiled.agg(
        collect_set("labels"),
        collect_set("path_length"),
        F.min(when(~col("match.verdict").isin(*VERDICTS), col("match.verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise DataError(f"a URL rule has the verdict {invalid_verdict!r}")
    prefix = substring("digest", 1, prefix_bytes).alias("prefix")
    deduplicated_rules = aggregate_for_skew_join(
        compiled, ["digest"], match=F.max("match")
    )

    parsed_urls = pages.select(
        struct("*").alias("row"), *parse_host_and_path(col("url"))
    )
    lookup_keys = _build_lookup_keys(parsed_urls, label_counts, path_lengths).select(
        "*", prefix
    )
    candidates = semi_join(
        lookup_keys, aggregate_for_skew_join(compiled.select(prefix), ["prefix"])
    )
    matches = candidates.join(broadcast_if_small(deduplicated_rules), "digest")
    best_matches = aggregate_for_skew_join(
        matches, ["host", "path"], match=F.max("match")
    )
    return unpack_rows(
        parsed_urls.join(best_matches, ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("match.rule"),
        verdict=coalesce("match.verdict", lit(default)),
    )
