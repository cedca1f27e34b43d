"""Allow or block pages based on URL rules and host reputation, using only DataFrame functions.

Bad-page rates have hierarchical beta priors: a host's is centered on the rate of its registered domain, a domain's on
the rate of its suffix, and a suffix's on the global rate. The prior strength at each level is estimated from the
variation among siblings (empirical Bayes). A host is blocked when the lower bound of its posterior exceeds the
threshold, so a single bad page doesn't get it blocked, while a new host under a bad domain starts with a high prior.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import zero_if_null, total, totals
from ordersieve.llm.addresses import domain_of, extract_host, extract_path, suffix_of
from ordersieve.operators.joins import join_lookup
from ordersieve.sources.workspace import Scratch, materialize, scratch_space

WEAKEST_PRIOR = 2.0
UNKNOWN_PRIOR = 20.0
STRONGEST_PRIOR = 200.0
"""Minimum, fallback and maximum prior strength in pages. The fallback is used if no parent has two labelled children."""

_PARENT_LEVELS = {"suffix": "web", "domain": "suffix", "host": "domain"}


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    extra_suffixes: Collection[str] = (),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound`` for each page.

    ``outcomes`` holds the ``url`` and ``is_bad`` of labelled pages; every labelled row is counted. The longest matching
    rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` at the given confidence; without any labels, it is allowed. A null URL, or one without ``://``,
    has an empty host and path. Duplicate rows are preserved, and other columns are ignored.
    """
    urls = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    reputation = host_reputation(
        urls.select("host"), outcomes, confidence, extra_suffixes
    )
    scored = join_lookup(urls, reputation, ["host"], spread_by=["page_id", "path"])
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fitting.verdict", reputation_verdict).alias("verdict")
    with_rule = scored.withColumn("fitting", _longest_matching_rule(rules))
    return with_rule.select(
        "page_id", "host", "path", "fitting.rule", verdict, "bad_rate", "lower_bound"
    )


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    extra_suffixes: Collection[str] = (),
) -> DataFrame:
    """Return the posterior mean ``bad_rate`` and its ``lower_bound`` for each ``host`` in either input."""
    labelled = outcomes.select(extract_host(F.col("url")).alias("host"), "is_bad")
    counts = (
        hosts.unionByName(labelled, allowMissingColumns=True)
        .groupBy("host")
        .agg(F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad"))
        .withColumn("domain", domain_of(F.col("host"), extra_suffixes))
        .withColumns(
            {"suffix": suffix_of(F.col("domain"), extra_suffixes), "web": F.lit("")}
        )
    )
    with scratch_space(hosts.sparkSession) as scratch:
        level_counts = _sums_by_level(counts, scratch)
        posterior = level_counts["web"].withColumn(
            "bad_rate", F.expr("(bad + 0.5D) / (pages + 1)")
        )
        posterior = posterior.withColumn(
            "variance", F.expr("bad_rate * (1 - bad_rate) / (pages + 2)")
        )
        for level, parent in _PARENT_LEVELS.items():
            parent_stats = posterior.select(
                parent, F.struct("pages", "bad", "bad_rate", "variance").alias("family")
            )
            children = scratch.store(
                join_lookup(
                    level_counts[level], parent_stats, [parent], spread_by=[level]
                )
            )
            posterior = _apply_shrinkage(children, _estimate_prior_strength(children))
        return materialize(
            posterior.select(
                "host", "bad_rate", _lower_bound(confidence).alias("lower_bound")
            )
        )


def _sums_by_level(host_counts: DataFrame, scratch: Scratch) -> dict[str, DataFrame]:
    hosts = scratch.store(host_counts)
    domains = scratch.store(
        hosts.groupBy("domain", "suffix", "web").agg(*totals("pages", "bad"))
    )
    suffixes = scratch.store(
        domains.groupBy("suffix", "web").agg(*totals("pages", "bad"))
    )
    overall = scratch.store(suffixes.groupBy("web").agg(*totals("pages", "bad")))
    return {"host": hosts, "domain": domains, "suffix": suffixes, "web": overall}


def _estimate_prior_strength(children: DataFrame) -> float:
    """Estimate the beta-binomial prior strength by the method of moments.

    Overdispersion is measured by how far Pearson's chi-square among siblings exceeds its binomial expectation.
    """
    pooled_rate = F.col("family.bad") / F.col("family.pages")
    page_share = F.col("pages") / F.col("family.pages")
    bernoulli_variance = F.col("family.bad_rate") * (1 - F.col("family.bad_rate"))
    chi_square, expected_chi_square, correlation_scale = (
        children.where("pages > 0")
        .agg(
            total(
                F.pow(F.col("bad") - F.col("pages") * pooled_rate, 2)
                / (F.col("pages") * bernoulli_variance)
            ),
            total(1 - page_share),
            total((F.col("pages") - 1) * (1 - page_share)),
        )
        .first()
    )
    if correlation_scale == 0:
        return UNKNOWN_PRIOR
    correlation = max(
        (chi_square - expected_chi_square) / correlation_scale,
        1 / (STRONGEST_PRIOR + 1),
    )
    return max(1 / correlation - 1, WEAKEST_PRIOR)


def _apply_shrinkage(children: DataFrame, prior_strength: float) -> DataFrame:
    """Add the posterior ``bad_rate`` and its ``variance``, which includes the uncertainty in the parent's rate."""
    weight = F.col("pages") + prior_strength
    rate = (F.col("bad") + prior_strength * F.col("family.bad_rate")) / weight
    variance = rate * (1 - rate) / (weight + 1) + F.pow(
        prior_strength / weight, 2
    ) * F.col("family.variance")
    return children.withColumns({"bad_rate": rate, "variance": variance})


def _lower_bound(confidence: float) -> Column:
    """Return the posterior's lower credible bound, using a normal approximation on the log-odds scale."""
    rate = F.col("bad_rate")
    margin = NormalDist().inv_cdf(confidence) * F.try_divide(
        F.sqrt("variance"), rate * (1 - rate)
    )
    return rate / (rate + (1 - rate) * F.exp(zero_if_null(margin)))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(matches_host & F.col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
        reverse=True,
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
