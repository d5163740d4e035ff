"""Allow or block pages using URL rules, falling back to host reputation.

Most hosts have too few labelled pages for a reliable estimate, so the model is hierarchical: each
level (suffix, registered domain, host) has a beta prior centred on its parent's posterior mean.
Prior strength is estimated from the overdispersion among the groups at that level.
The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.frames import left_join_lookup
from smeltery.sources.scratch import materialize

# Common two-label public suffixes. Pass the full Public Suffix List for a production crawl.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Bounds on prior strength (a page pseudo-count), and the default when it cannot be estimated.
PRIOR_STRENGTH_BOUNDS = 1.0, 1000.0
DEFAULT_PRIOR_STRENGTH = 2.0


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def mentions_any(html: Column | str, terms: Collection[str]) -> Column:
    """Check for a whole-word match of any term, as a cheap heuristic label for unreviewed pages."""
    lower_html = F.lower(html)
    # A substring prefilter skips the much slower regular expression for most pages.
    has_substring = F.array_contains(
        F.array(*(lower_html.contains(term.lower()) for term in terms)), True
    )
    return has_substring & lower_html.rlike(
        rf"\b(?:{'|'.join(re.escape(t.lower()) for t in terms)})\b"
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each page's ``url``, given labelled ``outcomes`` with ``url`` and ``bad`` columns.

    Adds ``host``, ``path``, the longest matching ``rule``, the ``verdict``, and the host's
    posterior ``bad_rate`` with its lower credible bound ``bad_rate_low``. Rules take precedence
    over reputation, and block rules win ties on length. A page with no matching rule is blocked if
    the lower bound exceeds ``max_bad_rate``.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation.
    Outcomes with a null ``bad`` are ignored, and outcomes are not deduplicated. A host without
    outcomes inherits its domain's or suffix's rate. If there are no outcomes, every rate is 0.5.
    If ``pages`` is empty, the result is empty.
    """
    reputation = host_reputation(pages, outcomes, confidence, compound_suffixes)
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    scored = left_join_lookup(
        parsed,
        _normalise_host(F.col("host")),
        reputation.select("site", "bad_rate", "bad_rate_low"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    rule_matches = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    no_rule = F.lit(None).cast("string")
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return scored.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(is_match, str(rule)) for is_match, rule in rule_matches),
                no_rule,
            ),
            "verdict": F.coalesce(
                *(F.when(is_match, rule.verdict) for is_match, rule in rule_matches),
                reputation_verdict,
            ),
        }
    )


def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return one row per ``site`` (host without userinfo, port or trailing dot) in either input.

    Includes ``domain``, ``suffix``, the ``labelled`` and ``bad`` page counts, the posterior mean
    ``bad_rate``, its effective sample size ``evidence``, and the lower bound ``bad_rate_low``.
    """
    all_urls = outcomes.select("url", F.col("bad").cast("boolean")).unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    site_counts = all_urls.groupBy(_normalise_host(url_host("url")).alias("site")).agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    sites = materialize(
        site_counts.withColumns(_extract_domain_parts(F.col("site"), compound_suffixes))
    )
    sum_exprs = F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    labelled_count, bad_count = sites.agg(*sum_exprs).first()
    global_rate = F.lit(((bad_count or 0) + 0.5) / ((labelled_count or 0) + 1))

    suffixes = _apply_shrinkage(
        sites.groupBy("suffix").agg(*sum_exprs).withColumn("prior", global_rate)
    )
    domains = sites.groupBy("suffix", "domain").agg(*sum_exprs)
    domains = _apply_shrinkage(
        left_join_lookup(
            domains, "suffix", suffixes.selectExpr("suffix", "bad_rate AS prior")
        )
    )
    hosts = _apply_shrinkage(
        left_join_lookup(
            sites, "domain", domains.selectExpr("domain", "bad_rate AS prior")
        )
    )
    return hosts.withColumn("bad_rate_low", _wilson_lower_bound(confidence))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _normalise_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _extract_domain_parts(
    site: Column, compound_suffixes: Collection[str]
) -> dict[str, Column]:
    """Extract ``suffix`` and registered ``domain``. IP addresses are domains sharing one suffix."""
    suffix_label_count = F.lit(1)
    for label_count in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        is_known_suffix = F.substring_index(site, ".", -label_count).isin(
            list(compound_suffixes)
        )
        suffix_label_count = F.when(is_known_suffix, label_count).otherwise(
            suffix_label_count
        )
    is_ip_address = site.rlike(r"(\]|(\A|\.)[0-9]+)\z")

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return {
        "suffix": F.when(is_ip_address, "<address>").otherwise(
            get_last_labels(suffix_label_count)
        ),
        "domain": F.when(is_ip_address, site).otherwise(
            get_last_labels(suffix_label_count + 1)
        ),
    }


def _apply_shrinkage(group_counts: DataFrame) -> DataFrame:
    """Replace each group's ``prior`` mean with its posterior ``bad_rate`` and ``evidence``."""
    group_counts = materialize(group_counts)
    prior_strength = _estimate_prior_strength(group_counts)
    effective_sample_size = F.col("labelled") + prior_strength
    posterior_mean = (
        F.col("bad") + F.col("prior") * prior_strength
    ) / effective_sample_size
    return group_counts.withColumns(
        {"bad_rate": posterior_mean, "evidence": effective_sample_size}
    ).drop("prior")


def _estimate_prior_strength(group_counts: DataFrame) -> float:
    """Estimate a level's prior strength, as a page pseudo-count, by the method of moments.

    For n pages, the beta-binomial variance is ``1 + (n - 1) / (strength + 1)`` times the
    binomial variance.
    """
    dispersion = "pow(bad - labelled * prior, 2) / (labelled * prior * (1 - prior))"
    informative = group_counts.where("labelled > 1 AND prior > 0 AND prior < 1")
    overdispersion, degrees_of_freedom = informative.selectExpr(
        f"sum({dispersion} - 1)", "sum(labelled - 1)"
    ).first()
    if not degrees_of_freedom:
        return DEFAULT_PRIOR_STRENGTH
    lower, upper = PRIOR_STRENGTH_BOUNDS
    return (
        min(max(degrees_of_freedom / overdispersion - 1, lower), upper)
        if overdispersion > 0
        else upper
    )


def _wilson_lower_bound(confidence: float) -> Column:
    """Approximate the lower posterior quantile with the Wilson score bound, which is in [0, 1]."""
    z = NormalDist().inv_cdf(confidence)
    rate = F.col("bad_rate")
    n = F.col("evidence") + 1
    margin = z * F.sqrt(rate * (1 - rate) / n + z**2 / (4 * n * n))
    return F.greatest((rate + z**2 / (2 * n) - margin) / (1 + z**2 / n), F.lit(0.0))
