"""URL classification by explicit rules, falling back to a learned tree of path templates per host.

The tree is built one level of path segments at a time. Numbers and identifiers are normalized to
``{n}`` and ``{id}``, and rare segments to ``*``. Branches whose labels do not differ significantly
from those of the sibling with the most labels are merged with it into ``{alike}``. A template's
*purity* is its fraction of good labels, smoothed towards that of the other pages under its parent
so that a few bad pages do not get it blocked.
There is no limit on path depth. Consecutive non-branching levels are traversed in a single step.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    translate,
    unhex,
    when,
)

from orderflow.llm.frames import n_rows, salted_join, store
from orderflow.operators.relational import lookup_join, union_all

ALLOW, BLOCK = "allow", "block"

# Words typical of gambling, pharmacy, adult and link-farm pages.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Skipping non-branching levels only pays off when more than this many levels remain. Does not affect results.
FEW_LEVELS = 2

_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_good")


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building and classifying templates.

    A segment with fewer than ``min_pages`` pages under its parent becomes a wildcard. Branches with
    at least ``min_labelled`` labels each are merged unless their good-label rates differ by more than
    ``max_z`` standard errors. ``prior_labels`` is the weight of a template's prior, as a pseudo-count.
    Templates with purity below ``min_purity`` are blocked.
    """

    min_pages: int = 5
    min_labelled: int = 5
    max_z: float = 1.96
    prior_labels: float = 4.0
    min_purity: float = 0.5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify pages given ``page_id``, ``url`` and the label ``is_good`` (null for unlabelled pages).

    The longest matching rule applies, and block rules win ties. If no rule matches, the template's
    verdict is used. Returns one row per input row with ``page_id``, ``host`` (ASCII lower-cased), ``path``,
    ``rule`` (host and path, or null), ``verdict``, ``template``, ``purity`` and ``template_verdict``.

    A null URL, or one without ``://``, has an empty host and path. URLs are not truncated and rows
    are not deduplicated. A host without labels gets the global purity, and if there are no labels
    at all, every template is allowed. Extra columns are ignored. Empty input produces no rows.
    """
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        col("is_good").cast("boolean"),
    )
    parsed = store(
        parsed.withColumn("shape", _normalize_path_segments(col("path"))), "urls"
    )

    scored = salted_join(
        parsed,
        _build_templates(parsed, settings),
        ["host", "shape"],
        ["page_id", "path"],
    )
    template_verdict = when(col("purity") < settings.min_purity, BLOCK).otherwise(ALLOW)
    rule = _match_longest_rule(rules)
    return scored.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
        template_verdict.alias("template_verdict"),
    )


def content_label(html: Column) -> Column:
    """Derive a weak ``is_good`` label for unlabelled crawls.

    A page is good if it has no spam words and no run of words ending in symbols. The label is noisy
    for individual pages, which per-template smoothing compensates for. Null HTML gives a null label.
    """
    words = split(lower(html), "[^a-z]+")
    has_symbol_spam = html.rlike(r"[#$%&*!|]{2}(?: \S{1,40}[#$%&*!|;]{2}){4}")
    return ~(arrays_overlap(words, lit(list(SPAM_WORDS))) | has_symbol_spam)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict in {rule}")
        host = rule.host.lower()
        is_match = ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(rule.path)
        decision = struct(
            lit(host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        candidates.append(when(is_match, decision))
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def _normalize_path_segments(path: Column) -> Column:
    """Return a path's *shape*: its segments, with long hex identifiers and numbers replaced by placeholders."""
    without_ids = regexp_replace(
        path, r"(?i)(?<=/)(?=[a-f-]{0,63}\d)[\da-f-]{16,}+(?=[/.]|\z)", "{id}"
    )
    return array_remove(split(regexp_replace(without_ids, r"\d+", "{n}"), "/"), "")


def _build_templates(parsed: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute ``template`` and ``purity`` per host and shape. The tree is built from distinct shapes, not pages."""
    shapes = store(
        parsed.groupBy("host", "shape").agg(
            count("*").alias("n_pages"),
            count("is_good").alias("n_labelled"),
            count_if("is_good").alias("n_good"),
        ),
        "url-shapes",
    )
    totals = shapes.agg(F.max(size("shape")), F.sum("n_labelled"), F.sum("n_good"))
    levels_left, n_labelled, n_good = totals.fillna(0).first()
    global_prior = lit(
        (n_good + settings.prior_labels) / (n_labelled + settings.prior_labels)
    )
    roots = shapes.groupBy("host").agg(*_summed_counts(), n_rows())
    roots = roots.select(
        "host",
        lit("").alias("template"),
        _label_stats(global_prior).alias("node"),
        "n_rows",
    )

    frontier = (
        salted_join(shapes, roots, ["host"], ["shape"])
        .drop("n_rows")
        .withColumn("n_left", size("shape"))
    )
    completed, at_forks = [], False
    while levels_left:
        frontier = store(frontier, "url-tree")
        completed.append(frontier.filter("n_left = 0"))
        frontier = frontier.filter("n_left > 0")
        levels_left = frontier.agg(F.max("n_left")).first()[0] or 0
        if levels_left > FEW_LEVELS and not at_forks:
            frontier, at_forks = _advance_to_next_fork(frontier, settings), True
        elif levels_left:
            frontier, at_forks, levels_left = (
                _descend_one_level(frontier, settings),
                False,
                levels_left - 1,
            )
    frontier = union_all(
        part.select("host", "shape", "template", "node", "n_pages")
        for part in [*completed, frontier]
    )
    purity = _smoothed_purity(col("node.n_good"), col("node.n_labelled"), settings)
    return frontier.select(
        "host",
        "shape",
        "template",
        purity.alias("purity"),
        col("n_pages").alias("n_rows"),
    )


def _advance_to_next_fork(frontier: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each shape to its last segment or to the next fork under its template.

    Equivalent to calling :func:`_descend_one_level` once for each level traversed.
    """
    # Key on a digest because the template may be too long to repeat for every exploded segment.
    frontier = frontier.withColumn(
        "start", unhex(sha2(to_json(struct("host", "template", "node")), 256))
    )
    length_counts = frontier.groupBy("start", "node", "n_left").agg(
        *_summed_counts(), n_rows()
    )
    by_length = sort_array(
        collect_list(struct("n_left", "n_good", "n_labelled", "n_rows"))
    )
    starts = length_counts.groupBy("start", "node").agg(
        *_summed_counts(), by_length.alias("ends")
    )
    jumps = lookup_join(
        starts, _find_common_branches(frontier, settings), "start"
    ).withColumn("end", explode("ends"))
    jumps = jumps.withColumn("n_steps", least("end.n_left", size("run")))

    def move_labels_to_prior(node: Column, label_counts: Column) -> Column:
        weight = settings.prior_labels
        prior = (label_counts["n_good"] + weight * node["prior"]) / (
            label_counts["n_labelled"] + weight
        )
        remaining_counts = (
            (node[name] - label_counts[name]).alias(name)
            for name in ("n_good", "n_labelled")
        )
        return struct(*remaining_counts, prior.alias("prior"))

    # Between forks, label stats change only where paths end: their labels become the prior for the longer paths.
    at_start = struct(
        *(
            (col(f"node.{name}") - col(name)).alias(name)
            for name in ("n_good", "n_labelled")
        )
    )
    shorter_paths = F.filter("ends", lambda end: end["n_left"] < col("n_steps"))
    target_node = aggregate(
        shorter_paths, move_labels_to_prior(col("node"), at_start), move_labels_to_prior
    )
    jumps = jumps.select(
        "start",
        "end.n_left",
        "end.n_rows",
        F.slice("run", 1, col("n_steps")).alias("crossed"),
        when(col("n_steps") > 0, target_node).otherwise(col("node")).alias("reached"),
    )
    return salted_join(frontier, jumps, ["start", "n_left"], ["shape"]).select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        concat_ws("/", "template", "crossed").alias("template"),
        col("reached").alias("node"),
        (col("n_left") - size("crossed")).alias("n_left"),
    )


def _find_common_branches(frontier: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return, for each ``start``, the ``run`` of branches its shapes share. Shorter shapes may end within the run."""
    remaining = posexplode(F.slice("shape", -col("n_left"), col("n_left"))).alias(
        "level", "segment"
    )
    segments = frontier.select("start", "n_pages", remaining).groupBy(
        "start", "level", "segment"
    )
    segments = segments.agg(F.sum("n_pages").alias("n_pages")).withColumn(
        "branch", _branch_key(settings)
    )
    levels = segments.groupBy("start", "level").agg(
        F.min("branch").alias("first"), F.max("branch").alias("last")
    )
    run_length = coalesce(
        F.min(when(col("first") != col("last"), col("level"))), F.max("level") + 1
    )
    branches = sort_array(collect_list(struct("level", "first")))["first"]
    return levels.groupBy("start").agg(F.slice(branches, 1, run_length).alias("run"))


def _branch_key(settings: TreeSettings) -> Column:
    return when(col("n_pages") >= settings.min_pages, col("segment")).otherwise("*")


def _descend_one_level(frontier: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each shape to a child template by consuming the first of its ``n_left`` remaining segments."""
    parent_key = ["host", "template"]
    frontier = frontier.withColumn(
        "segment", get("shape", size("shape") - col("n_left"))
    )
    segments = frontier.groupBy(*parent_key, "node", "segment").agg(
        *_summed_counts(), n_rows()
    )
    segments = segments.withColumn("branch", _branch_key(settings))
    branches = segments.groupBy(*parent_key, "node", "branch").agg(
        *_summed_counts(), count("*").alias("n_segments")
    )
    children = _merge_similar_branches(store(branches, "url-branches"), settings)

    transitions = salted_join(
        segments.select(
            *parent_key, "segment", "branch", col("n_rows").alias("n_shapes")
        ),
        children,
        [*parent_key, "branch"],
        ["segment"],
    ).select(
        *parent_key, "segment", "child", "child_node", col("n_shapes").alias("n_rows")
    )
    return salted_join(
        frontier, transitions, [*parent_key, "segment"], ["shape"], "left"
    ).select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        concat_ws("/", "template", "child").alias("template"),
        coalesce("child_node", "node").alias("node"),
        (col("n_left") - 1).alias("n_left"),
    )


def _merge_similar_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge similar sibling branches and return each branch's ``child`` name and ``child_node`` label stats."""
    parent_key = ["host", "template"]
    baseline = F.max(struct("n_labelled", "branch", "n_good")).alias("best")
    compared = salted_join(
        branches,
        branches.groupBy(*parent_key).agg(baseline, n_rows()),
        parent_key,
        ["branch"],
    )

    # Two-proportion z-test against the sibling with the most labels, with both sides squared.
    n_branch = col("n_labelled")
    n_baseline = col("best.n_labelled")
    pooled = (col("n_good") + col("best.n_good")) / (n_branch + n_baseline)
    diff = col("n_good") / n_branch - col("best.n_good") / n_baseline
    not_significant = diff * diff <= settings.max_z**2 * pooled * (1 - pooled) * (
        1 / n_branch + 1 / n_baseline
    )
    is_similar = when(
        n_branch >= max(settings.min_labelled, 1), not_significant
    ).otherwise(False)
    compared = compared.withColumn("is_alike", is_similar).drop("n_rows")

    similar_sums = [
        F.sum(when(col("is_alike"), col(name))).alias(f"alike_{name}")
        for name in _COUNT_COLUMNS
    ]
    pooled_counts = compared.groupBy(*parent_key).agg(
        count_if("is_alike").alias("n_alike"), *similar_sums, n_rows()
    )
    should_merge = col("is_alike") & (col("n_alike") > 1)
    merged = salted_join(compared, pooled_counts, parent_key, ["branch"]).withColumns(
        {
            name: when(should_merge, col(f"alike_{name}")).otherwise(col(name))
            for name in _COUNT_COLUMNS
        }
    )
    # Exclude a child's own labels from its prior to avoid counting them again at every level.
    prior = _smoothed_purity(
        *(col(f"node.{name}") - col(name) for name in ("n_good", "n_labelled")),
        settings,
    )
    return merged.select(
        *parent_key,
        "branch",
        when(should_merge, "{alike}").otherwise(col("branch")).alias("child"),
        _label_stats(prior).alias("child_node"),
        col("n_segments").alias("n_rows"),
    )


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _label_stats(prior: Column) -> Column:
    return struct("n_good", "n_labelled", prior.alias("prior"))


def _smoothed_purity(
    n_good: Column, n_labelled: Column, settings: TreeSettings
) -> Column:
    return (n_good + settings.prior_labels * col("node.prior")) / (
        n_labelled + settings.prior_labels
    )
