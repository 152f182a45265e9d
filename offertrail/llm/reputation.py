"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on
its registered domain's rate, the domain's on its public suffix's, and the suffix's on the global
rate. The prior strength at each level is estimated from the observed variance between siblings.
A host is blocked only if its posterior lower bound exceeds the threshold, which avoids false
positives on small samples. An unseen host under a bad domain is blocked immediately, provided that
sibling hosts generally have similar rates.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    try_divide,
    when,
)

from offertrail.scale.joins import join_lookup
from offertrail.scale.workspace import materialize_and_free_shuffles

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full Public Suffix List for a real crawl.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *("com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "net.au", "org.au", "org.uk"),
)

# (child, parent) column pairs, ordered from leaf to root.
_HIERARCHY_LEVELS = (("site", "domain"), ("domain", "suffix"), ("suffix", "crawl"))
# Minimum and maximum prior strength in pages, and the default when no siblings can be compared.
_WEAKEST = 2.0
_STRONGEST = 1000.0
_UNKNOWN_STRENGTH = 10.0
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    ``outcomes`` has a ``url`` and a boolean ``bad`` for each labelled page. Duplicate rows are
    counted, and rows with a null ``bad`` are ignored. The longest matching rule applies, with ties
    broken by rule order. If no rule matches, a page is blocked when its host's ``lower_bound``
    exceeds ``max_bad_share``. A null URL, or one without ``://``, has an empty host and path, and
    the empty host is scored like any other. If ``outcomes`` is empty, only rules block pages.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and
    ``lower_bound``. Ids are only passed through and may be null or duplicated.
    """
    host, path = col("host"), col("path")
    parsed_df = pages.select(
        "page_id", url_host("url").alias("host"), _url_part("url", 2).alias("path")
    )
    labelled_df = outcomes.select(url_host("url").alias("host"), "bad")
    observations_df = (
        parsed_df.select("host", lit(None).cast("boolean"))
        .union(labelled_df)
        .toDF("host", "bad")
    )
    reputation_df = compute_host_reputation(
        observations_df, confidence, suffixes
    ).select("site", "bad_share", "lower_bound")

    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    reputation_verdict = when(col("lower_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    decision = coalesce(*rule_matches, array(lit(None), reputation_verdict))
    return (
        parsed_df.withColumn("site", _normalize_host(host))
        .join(materialize_and_free_shuffles(reputation_df), "site", "left")
        .select(
            *parsed_df.columns,
            decision[0].alias("rule"),
            decision[1].alias("verdict"),
            "bad_share",
            "lower_bound",
        )
    )


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate each host's bad-page rate from ``pages`` (``host``, ``bad``: null if unlabelled).

    Returns one row per ``site`` (the host without user info, port or trailing dot), with its
    ``domain``, ``suffix``, ``labelled`` and ``bad`` page counts, the posterior mean ``bad_share``
    and its one-sided ``lower_bound`` at the given confidence.
    """
    site_counts = pages.groupBy(_normalize_host(col("host")).alias("site")).agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    level_dfs = [materialize_and_free_shuffles(_with_ancestors(site_counts, suffixes))]
    strengths = []
    for depth, (_, parent_col) in enumerate(_HIERARCHY_LEVELS):
        strengths.append(_estimate_prior_strength(level_dfs[-1], parent_col))
        ancestor_cols = [name for _, name in _HIERARCHY_LEVELS[depth:]]
        level_dfs.append(
            materialize_and_free_shuffles(
                _pool_counts(level_dfs[-1], ancestor_cols, strengths[-1])
            )
        )

    # The root level (the whole crawl) uses a uniform prior.
    posterior_df = level_dfs.pop().withColumns(
        {"alpha": col("bad") + 1, "mass": col("labelled") + 2}
    )
    for (_, parent_col), child_df, strength in reversed(
        list(zip(_HIERARCHY_LEVELS, level_dfs, strengths))
    ):
        posterior_df = _compute_posterior(
            child_df,
            posterior_df.select(parent_col, "alpha", "mass"),
            parent_col,
            strength,
        )
    alpha, mass = col("alpha"), col("mass")
    return posterior_df.select(
        *("site", "domain", "suffix", "labelled", "bad"),
        (alpha / mass).alias("bad_share"),
        beta_lower_bound(alpha, mass - alpha, confidence).alias("lower_bound"),
    )


def url_host(url: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return translate(_url_part(url, 1), _UPPER, _LOWER)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution (Paulson, 1942).

    A beta variable is a ratio of gamma variables, whose cube roots are nearly normal, so the bound
    is the root of a quadratic. This requires a ``beta`` of about 1 or more. Small values are
    clamped upwards, which underestimates the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    (mean_a, var_a), (mean_b, var_b) = _cube_root_moments(alpha), _cube_root_moments(
        beta
    )
    margin = z * sqrt(mean_a**2 * var_b + mean_b**2 * var_a - z * z * var_a * var_b)
    root = try_divide(mean_a**2 - z * z * var_a, mean_a * mean_b + margin)
    odds = when(mean_a > z * sqrt(var_a), root**3 * alpha / beta).otherwise(0.0)
    return 1 - 1 / (1 + odds)


def _cube_root_moments(shape: Column) -> tuple[Column, Column]:
    """Approximate the mean and variance of ``cbrt(X / E[X])`` for a gamma ``X`` by series."""
    first_order = 1 / (9 * shape)
    third_order = 1 / (2187 * greatest(shape, lit(1.0)) ** 3)
    return 1 - first_order + 10 * third_order, first_order - 13 * third_order


def _url_part(url: str, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _with_ancestors(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``crawl``. An IP address is its own domain, with no suffix."""
    site = col("site")
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)

    def extract_suffix(extra_labels: int) -> Column:
        suffix_matches = [
            when(
                substring_index(site, ".", -depth).isin(*suffixes),
                substring_index(site, ".", -depth - extra_labels),
            )
            for depth in depths
        ]
        return coalesce(*suffix_matches, substring_index(site, ".", -1 - extra_labels))

    is_ip_address = site.rlike(r"^(\[.*\]|[0-9.]+)$")
    return sites.select(
        "*",
        when(is_ip_address, site).otherwise(extract_suffix(1)).alias("domain"),
        when(is_ip_address, "").otherwise(extract_suffix(0)).alias("suffix"),
        lit(0).alias("crawl"),
    )


def _estimate_prior_strength(child_df: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial prior strength by the method of moments, pooled over parents."""
    n_labelled = col("labelled").cast("double")
    n_bad = col("bad").cast("double")
    parent_stats = (
        child_df.filter(n_labelled > 0)
        .groupBy(parent_col)
        .agg(
            (
                F.sum(n_bad * n_bad / n_labelled)
                - F.sum(n_bad) ** 2 / F.sum(n_labelled)
            ).alias("scatter"),
            (
                F.sum(n_bad)
                / F.sum(n_labelled)
                * (1 - F.sum(n_bad) / F.sum(n_labelled))
            ).alias("variance"),
            (
                F.sum(n_labelled) - F.sum(n_labelled * n_labelled) / F.sum(n_labelled)
            ).alias("leverage"),
            (count("*") - 1).alias("freedom"),
        )
    )
    overdispersion, max_overdispersion = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (leverage - freedom))"
    ).first()
    if max_overdispersion is None or max_overdispersion < 1e-6:
        return _UNKNOWN_STRENGTH
    return (
        min(max(max_overdispersion / overdispersion - 1, _WEAKEST), _STRONGEST)
        if overdispersion > 0
        else _STRONGEST
    )


def _page_weight(strength: float) -> Column:
    """Return a page's weight in its parent's counts, capping each child at ``strength`` + 1."""
    return least((strength + 1) / (strength + col("labelled")), lit(1.0))


def _pool_counts(
    child_df: DataFrame, ancestor_cols: Sequence[str], strength: float
) -> DataFrame:
    weighted_sums = (
        F.sum(_page_weight(strength) * col(name)).alias(name)
        for name in ("labelled", "bad")
    )
    return child_df.groupBy(*ancestor_cols).agg(*weighted_sums)


def _compute_posterior(
    child_df: DataFrame, parent_df: DataFrame, parent_col: str, strength: float
) -> DataFrame:
    """Compute each child's posterior, centring its prior on the parent's leave-one-out posterior.

    The prior variance is the variance between siblings plus the parent's remaining uncertainty.
    """
    n_labelled = col("labelled")
    n_bad = col("bad")
    weight = _page_weight(strength)
    leave_one_out_mass = greatest(col("mass") - weight * n_labelled, lit(1e-9))
    prior_mean = greatest(
        (col("alpha") - weight * n_bad) / leave_one_out_mass, lit(1e-9)
    )
    prior_mass = strength * leave_one_out_mass / (strength + leave_one_out_mass + 1)
    posterior = {
        "alpha": prior_mass * prior_mean + n_bad,
        "mass": prior_mass + n_labelled,
    }
    return join_lookup(child_df, parent_df, parent_col, how="inner").withColumns(
        posterior
    )
