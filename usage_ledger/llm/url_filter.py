"""Filter URLs with static rules, falling back to a learned tree of path templates per host.

The tree is stored as a table with one row per leaf, and a node is identified by its list of path segments.
A top-down pass replaces segments that are rare under their parent with wildcards. A bottom-up pass then merges
sibling branches with similar labels. Each level takes a few aggregations over all hosts at once, so even a
skewed host with a third of all URLs is distributed across the cluster.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.frames import (
    WORD_PATTERN,
    named,
    unique_column_name,
    with_result_columns,
)
from usage_ledger.operators.joins import prepare_lookup
from usage_ledger.session import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("labelled", "bad")
_CHI_SQUARE_CRITICAL_VALUE = 3.84
# Each level has its own lookup tables, and their combined size must be small enough to broadcast.
_LOOKUP_BYTES = 4 << 20


class UrlRule(NamedTuple):
    """Allows or blocks the paths that start with ``path``, on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule."""
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path).alias("name")
        case_expr = case_expr.when(
            is_match, F.struct(name, F.lit(rule.verdict).alias("verdict"))
        )
    return case_expr


def normalise_path(path: Column) -> Column:
    """Replace long hexadecimal ids with ``{id}``, then all remaining numbers with ``{n}``."""
    without_ids = F.regexp_replace(
        path,
        r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![A-Za-z])",
        "{id}",
    )
    return F.regexp_replace(without_ids, "[0-9]+", "{n}")


def is_junk_page(
    html: Column, min_words: int = 50, max_symbols_per_word: float = 0.3
) -> Column:
    """Flag pages whose visible text has too few words or too many symbols. Null for unfetched pages."""
    visible_text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*+>|&\w++;", " "
    )
    n_words, n_symbols = F.regexp_count(
        visible_text, F.lit(WORD_PATTERN)
    ), F.regexp_count(visible_text, F.lit("[#*$%|!]"))
    return (n_words < min_words) | (n_symbols > max_symbols_per_word * n_words)


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column | None = None,
    url_col: str = "url",
    min_support: int = 3,
    min_branches: int = 3,
    block_threshold: float = 0.8,
    max_depth: int = 8,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict``, the ``template`` and its ``bad_share``.

    A URL is labelled by its rule's verdict, falling back to ``is_bad`` (null if unknown). In each host's
    tree, a segment with fewer than ``min_support`` URLs under its parent becomes ``*``, and sibling branches
    with similar labels merge into ``{any}`` if there are at least ``min_branches`` of them. A URL with no
    matching rule is blocked if its template's Laplace-smoothed share of bad labels is at least
    ``block_threshold``. Paths are split into at most ``max_depth`` segments, with the remainder in the last.

    A template without labels has a share of 0.5 and is allowed. Null and malformed URLs get an empty
    host and path, have no template, and are allowed. Duplicate rows are each counted and each get a verdict.
    Empty input produces empty output.
    """
    host, path = parse_host_and_path(named(url_col))
    rule = longest_matching_rule(host, path, rules)
    label = F.coalesce(
        rule["verdict"] == "block",
        F.lit(None).cast("boolean") if is_bad is None else is_bad,
    )
    examples_df = pages_df.select(
        host.alias("host"), normalise_path(path).alias("shape"), label.alias("bad")
    ).filter("host != ''")
    templates_df = learn_templates(examples_df, min_support, min_branches, max_depth)

    key_col = unique_column_name(pages_df, "shape")
    match_col = unique_column_name(pages_df, "found")
    lookup_df = templates_df.select(
        F.struct("host", "shape").alias(key_col),
        F.struct("template", "bad_share").alias(match_col),
    )
    join_key = F.struct(host.alias("host"), normalise_path(path).alias("shape"))
    joined_df = pages_df.withColumn(key_col, join_key).join(
        prepare_lookup(lookup_df), key_col, "left"
    )
    bad_share = F.col(match_col)["bad_share"]
    verdict = F.coalesce(
        rule["verdict"],
        F.when(bad_share >= block_threshold, "block").otherwise("allow"),
    )
    result_cols = {"host": host, "path": path, "rule": rule["name"], "verdict": verdict}
    return with_result_columns(
        joined_df,
        result_cols
        | {"template": F.col(match_col)["template"], "bad_share": bad_share},
        key_col,
        match_col,
    )


def learn_templates(
    examples_df: DataFrame,
    min_support: int = 3,
    min_branches: int = 3,
    max_depth: int = 8,
) -> DataFrame:
    """Return each distinct (host, shape) with its ``template`` and that template's smoothed ``bad_share``."""
    count_aggs = [
        F.count("*").alias("urls"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    ]
    # Paths start with a slash, so segment 0 is empty and represents the root.
    segments = F.split("shape", "/", max_depth + 1)
    shapes_df = materialize(
        examples_df.groupBy("host", "shape")
        .agg(*count_aggs)
        .withColumn("leaf", segments)
    )
    depths = range(1, shapes_df.agg(F.max(F.size("leaf"))).first()[0] or 0)
    for depth in depths:
        shapes_df = _wildcard_rare_segments(shapes_df, depth, min_support)
    leaves_df = materialize(
        shapes_df.groupBy("host", "leaf")
        .agg(*_sum_counts())
        .withColumn("template", F.col("leaf"))
    )
    for depth in reversed(depths):
        leaves_df = _merge_branches(leaves_df, depth, min_branches)

    bad_shares_df = leaves_df.groupBy("host", "template").agg(
        _smoothed_bad_share(F.sum("bad"), F.sum("labelled")).alias("bad_share")
    )
    scored_df = leaves_df.drop(*_COUNT_COLUMNS).join(
        prepare_lookup(bad_shares_df, _LOOKUP_BYTES), ["host", "template"]
    )
    return shapes_df.join(
        prepare_lookup(scored_df, _LOOKUP_BYTES), ["host", "leaf"]
    ).select(
        "host", "shape", F.array_join("template", "/").alias("template"), "bad_share"
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _smoothed_bad_share(n_bad: Column, n_labelled: Column) -> Column:
    return (n_bad + 1) / (n_labelled + 2)


def _replace_segment(path_col: str, depth: int, replacement: str) -> Column:
    return F.transform(
        path_col, lambda segment, i: F.when(i == depth, replacement).otherwise(segment)
    )


def _wildcard_rare_segments(
    shapes_df: DataFrame, depth: int, min_support: int
) -> DataFrame:
    """Replace low-support segments at ``depth`` with a wildcard. Shallower levels must already be processed."""
    nodes_df = shapes_df.withColumn("node", F.slice("leaf", 1, depth + 1))
    is_literal = ~F.coalesce(F.get("leaf", depth), F.lit("")).isin("", "{n}", "{id}")
    support_df = (
        nodes_df.filter(is_literal)
        .groupBy("host", "node")
        .agg(F.sum("urls").alias("support"))
    )
    frequent_df = prepare_lookup(
        support_df.filter(F.col("support") >= min_support), _LOOKUP_BYTES
    )
    leaf = F.when(
        is_literal & F.col("support").isNull(), _replace_segment("leaf", depth, "*")
    ).otherwise(F.col("leaf"))
    return materialize(
        nodes_df.join(frequent_df, ["host", "node"], "left")
        .withColumn("leaf", leaf)
        .select(*shapes_df.columns)
    )


def _merge_branches(leaves_df: DataFrame, depth: int, min_branches: int) -> DataFrame:
    """Merge similar branches within each fork. Deeper levels must already be merged.

    A fork is a group of templates that differ only at ``depth``. Its baseline share of bad labels comes from its
    mostly bad branches if they are the majority, and from the others if not, so one large outlier can't skew it.
    A branch is similar unless a chi-square test rejects the baseline at the 5% level, so an unlabelled branch
    merges with siblings that agree.
    """
    fork_keys = ["host", "fork"]
    is_labelled = F.col("labelled") > 0
    branches_df = (
        leaves_df.filter(F.size("template") > depth)
        .groupBy("host", "template")
        .agg(*_sum_counts())
    )
    branches_df = branches_df.withColumn(
        "fork", _replace_segment("template", depth, "{any}")
    )
    is_mostly_bad = 2 * F.col("bad") > F.col("labelled")
    bad_group_share, good_group_share = (
        _smoothed_bad_share(
            *(F.sum(F.when(in_group, F.col(name))) for name in ("bad", "labelled"))
        )
        for in_group in (is_mostly_bad, ~is_mostly_bad)
    )
    baseline_share = F.when(
        2 * F.count_if(is_mostly_bad) > F.count_if(is_labelled), bad_group_share
    ).otherwise(good_group_share)
    has_min_branches = (F.count_if(is_labelled) >= min_branches).alias("is_wide")
    forks_df = prepare_lookup(
        branches_df.groupBy(*fork_keys)
        .agg(baseline_share.alias("usual"), has_min_branches)
        .filter("is_wide"),
        _LOOKUP_BYTES,
    )
    if not forks_df.count():
        return leaves_df

    expected_bad = F.col("labelled") * F.col("usual")
    is_similar = (
        F.col("bad") - expected_bad
    ) ** 2 <= _CHI_SQUARE_CRITICAL_VALUE * expected_bad * (1 - F.col("usual"))
    similar_df = materialize(branches_df.join(forks_df, fork_keys).filter(is_similar))
    mergeable_df = prepare_lookup(
        similar_df.groupBy(*fork_keys).agg(has_min_branches).filter("is_wide"),
        _LOOKUP_BYTES,
    )
    mapping_df = prepare_lookup(
        similar_df.join(mergeable_df, fork_keys, "left_semi").select(
            "host", "template", "fork"
        ),
        _LOOKUP_BYTES,
    )
    merged_df = leaves_df.join(mapping_df, ["host", "template"], "left").withColumn(
        "template", F.coalesce("fork", "template")
    )
    return materialize(merged_df.drop("fork"))
