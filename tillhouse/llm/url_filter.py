"""Classify URLs with manual rules, falling back to a per-host tree of path templates.

Pages generated from the same template tend to be similar, so their labels generalize:

1. Top-down, replace numbers, ids and rare segments in each host's tree with wildcards.
2. Bottom-up, merge branches unless their labels differ significantly from their siblings'.
3. Block a template if its bad-label rate, smoothed towards the host's rate, is high.

The tree is expressed entirely as aggregations and joins, so even very large hosts stay distributed.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    Batches,
    map_batches,
    broadcast_if_small,
    configure_session,
    settle,
)
from tillhouse.llm.labellers import BAD, profile
from tillhouse.llm.texts import chunk_batches

ALLOW, BLOCK = "allow", "block"
RARE, MERGED = "*", "{any}"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ID_PATTERN = r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
_MARKUP_PATTERN = (
    r"(?is)<(script|style|head|nav|footer)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w{1,8};"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """A rule that matches paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class TreeSettings(NamedTuple):
    """Settings for learning and classifying path templates."""

    # A segment with fewer pages than this at its tree node becomes a wildcard.
    min_pages: int = 5
    # Maximum tree depth. The remainder of a deeper path is part of the last segment.
    levels: int = 8
    # Merge branches whose bad-label rate is within this many standard errors of their siblings'.
    max_z_score: float = 1.96
    # Weight, in pseudo-counts, of the host's bad-label rate as a prior for each template.
    smoothing: float = 2.0
    # Block templates whose smoothed bad-label rate is at least this value.
    min_purity: float = 0.7


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify pages given ``page_id``, ``url`` and a ``bad`` label that is null if unknown.

    Returns, per row: ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, the
    ``verdict``, and the page's ``template`` with its smoothed bad-label rate as ``purity``. Block
    rules take precedence over allow rules of the same length.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Long URLs are not truncated. Duplicate rows and null ids are passed through. Extra columns are
    ignored. Empty input returns no rows. If there are no labels, only rules can block a URL.
    """
    configure_session(pages.sparkSession)
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    parsed_urls = settle(
        pages.select(
            "page_id",
            F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
                "host"
            ),
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
            F.col("bad").cast("boolean"),
        ).withColumn("shape", _normalize_path(F.col("path")))
    )
    rule = _longest_matching_rule(rules)
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return parsed_urls.join(
        broadcast_if_small(settle(_learn_templates(parsed_urls, settings))),
        ["host", "shape"],
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def label_by_content(pages: DataFrame) -> DataFrame:
    """Run the prose labellers on the text of ``html`` and return ``page_id``, ``url`` and ``bad``.

    ``bad`` is true for two or more bad votes, false for none, and null for exactly one bad vote or
    a page with no words.
    """

    def label_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            text_profile = profile(chunk["text"])
            bad_votes = (text_profile.votes == BAD).sum(axis=1)
            is_uncertain = (bad_votes == 1) | (np.diff(text_profile.words.offsets) == 0)
            labels = pa.array(bad_votes > 1, mask=is_uncertain)
            yield chunk.drop_columns("text").append_column("bad", labels)

    text = F.regexp_replace(F.col("html").cast("string"), _MARKUP_PATTERN, " ").alias(
        "text"
    )
    texts = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), text
    )
    return map_batches(texts, label_batches, "page_id long, url string, bad boolean")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)


def _normalize_path(path: Column) -> Column:
    """Strip the leading and trailing slash, and replace ids and numbers with wildcards."""
    stripped = F.regexp_replace(path, r"^/|/\z", "")
    return F.regexp_replace(
        F.regexp_replace(stripped, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _learn_templates(parsed_urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and ``purity`` for each ``host`` and ``shape`` (normalized path)."""
    leaves = settle(
        parsed_urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        )
        .withColumn("segments", F.split("shape", "/", settings.levels))
    )
    depth, n_labelled, n_bad = leaves.agg(
        F.max(F.size("segments")), *_totals()[1:]
    ).first()
    for level in range(depth or 0):
        leaves = _generalize_rare_segments(leaves, level, settings.min_pages)
    for level in reversed(range(depth or 0)):
        leaves = _merge_templates(leaves, level, settings.max_z_score)

    def smooth_bad_rate(prior: Column) -> Column:
        prior_weight = settings.smoothing
        return (F.sum("bad") + prior_weight * prior) / (
            F.sum("labelled") + prior_weight
        )

    global_rate = F.lit(n_bad / n_labelled if n_labelled else 0.0)
    host_rates = leaves.groupBy("host").agg(
        smooth_bad_rate(global_rate).alias("host_share")
    )
    template_rates = (
        leaves.join(broadcast_if_small(settle(host_rates)), "host")
        .groupBy("host", "segments")
        .agg(smooth_bad_rate(F.first("host_share")).alias("purity"))
    )
    template = F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template")
    return leaves.join(
        broadcast_if_small(settle(template_rates)), ["host", "segments"]
    ).select("host", "shape", template, "purity")


def _generalize_rare_segments(
    leaves: DataFrame, level: int, min_pages: int
) -> DataFrame:
    """Wildcard segments at ``level`` with fewer than ``min_pages`` pages under the same parent."""
    node = F.when(F.size("segments") > level, F.slice("segments", 1, level + 1))
    node_totals = leaves.groupBy("host", node.alias("node")).agg(*_totals())
    return _apply_wildcard(
        leaves, node, node_totals.filter(F.col("pages") < min_pages), level, RARE
    )


def _merge_templates(leaves: DataFrame, level: int, max_z_score: float) -> DataFrame:
    """Merge templates that differ only at ``level``, unless their labels differ significantly."""
    branches = settle(
        leaves.filter(F.size("segments") > level)
        .groupBy("host", F.col("segments").alias("node"))
        .agg(*_totals())
        .withColumn("family", _replace_segment("node", level, MERGED))
    )
    group_keys = ["host", "family"]
    group_totals = branches.groupBy(*group_keys).agg(*_totals("all_"))
    # Two-proportion z-test of a branch against its siblings, squared and rearranged to avoid division.
    n_labelled, n_bad, total_labelled, total_bad = (
        F.col(name).cast("double")
        for name in ("labelled", "bad", "all_labelled", "all_bad")
    )
    scaled_variance = (
        total_bad
        * (total_labelled - total_bad)
        * n_labelled
        * (total_labelled - n_labelled)
    )
    is_similar = (
        n_bad * total_labelled - total_bad * n_labelled
    ) ** 2 * total_labelled <= max_z_score**2 * scaled_variance
    similar_branches = branches.join(
        broadcast_if_small(settle(group_totals)), group_keys
    ).filter(is_similar & (n_labelled > 0))
    mergeable_groups = similar_branches.groupBy(*group_keys).count().filter("count > 1")
    branches_to_merge = similar_branches.join(
        broadcast_if_small(settle(mergeable_groups)), group_keys, "left_semi"
    )
    return _apply_wildcard(leaves, F.col("segments"), branches_to_merge, level, MERGED)


def _apply_wildcard(
    leaves: DataFrame, node: Column, target_nodes: DataFrame, level: int, wildcard: str
) -> DataFrame:
    """Set the segment at ``level`` to ``wildcard`` where ``node`` is in ``target_nodes``."""
    flagged_nodes = broadcast_if_small(
        settle(target_nodes.select("host", "node", F.lit(True).alias("chosen")))
    )
    updated_segments = F.when(
        F.col("chosen"), _replace_segment("segments", level, wildcard)
    )
    return settle(
        leaves.withColumn("node", node)
        .join(flagged_nodes, ["host", "node"], "left")
        .withColumn("segments", F.coalesce(updated_segments, "segments"))
        .select(*leaves.columns)
    )


def _replace_segment(segments_col: str, level: int, value: str) -> Column:
    return F.transform(
        segments_col, lambda segment, i: F.when(i == level, value).otherwise(segment)
    )


def _totals(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]
