"""Verdicts on urls from rules and from an empirical-Bayes reputation of their hosts.

Labelled pages give each host a count of bad outcomes.  Few pages say little about a host,
so its share is shrunk towards that of its registered domain, the domain's towards that of
its suffix, and the suffix's towards that of all pages.  The strength of each prior is that of
a beta-binomial model, fitted to how much the shares differ at that level.  A host is blocked
when the lower bound of its posterior share of bad pages is above ``most_bad``.

A rule such as ``example.net/en/`` fits its host and all subdomains where the url's path
starts with the rule's; the longest fitting rule overrides the reputation.

Urls that are null or have no ``://`` have an empty host and path, and share one reputation.
Outcomes of a repeated id count once, as bad if any is.  Everything is a DataFrame operation.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the rules that fit, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}"))
                           & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _strength(groups: DataFrame) -> tuple[float, float]:
    """The mean share of bad outcomes in groups (n, bad), and how many outcomes the prior
    weighs, by the method of moments."""
    p = F.sum("bad") / F.sum("n")
    r = groups.filter("n > 0").agg(
        p.alias("p"), F.count("*").alias("k"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("s")).first()
    if not r["n"]:
        return 0.5, 2.0
    mean, spread = r["p"], r["p"] * (1 - r["p"])
    between = (r["s"] - r["n"] * mean**2) - (r["k"] - 1) * spread
    freedom = r["n"] - r["nn"] / r["n"]
    if between <= 0 or freedom <= 0:
        return mean, 1000.0
    return mean, min(1000.0, max(1.0, spread * freedom / between - 1))


def host_reputation(pages: DataFrame, outcomes: DataFrame, deviations: float = 1.64) -> DataFrame:
    """One row per host of ``pages`` (page_id, url): its labelled pages and bad ones by
    ``outcomes`` (page_id, bad), and the posterior mean and lower bound of its bad share."""
    once = outcomes.groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    hosts = stored(
        pages.select("page_id", host_of("url").alias("host")).join(once, "page_id", "left")
        .groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.coalesce(F.nullif(F.regexp_extract("host", _DOMAIN, 1), F.lit("")),
                                         F.col("host")))
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")), "hosts")
    domains = stored(hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"),
                                                           F.sum("bad").alias("bad")), "domains")
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    mean, of_suffix = _strength(suffixes)
    of_domain, of_host = _strength(domains)[1], _strength(hosts)[1]

    def shrunk(prior: Column | float, strength: float) -> Column:
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    suffixes = suffixes.select("suffix", shrunk(F.lit(mean), of_suffix).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", shrunk(F.col("suffix_share"), of_domain).alias("domain_share"))
    share = shrunk(F.col("domain_share"), of_host)
    bound = share - deviations * F.sqrt(share * (1 - share) / (F.col("n") + of_host + 1))
    return hosts.join(domains, "domain").select(
        "host", "n", "bad", share.alias("bad_share"),
        F.greatest(bound, F.lit(0.0)).alias("bad_at_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str],
               most_bad: float = 0.5) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), bad_share and
    bad_at_least."""
    reputation = stored(host_reputation(pages, outcomes), "reputation").drop("n", "bad")
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    judged = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")
    verdict = by_host if verdicts is None else F.coalesce(verdicts[F.col("rule")], by_host)
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_share", "bad_at_least")
