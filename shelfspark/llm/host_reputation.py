"""URL filtering by rules, and where no rule fits by an empirical-Bayes reputation of the host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.text import unused_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty for a null url or one without `://`.

    The host lies between the first `://` and the next `/`, `?`, `#` or the end, with A-Z lower-cased; the path goes
    on from there to `?`, `#` or the end.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (`host/path`) that fits: its host equals or contains this one, its path starts this one."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def registered_domain(host: Column, suffixes: list[str]) -> tuple[Column, Column]:
    """The suffix under which a host's site is registered, and that site: the suffix with one label before it.

    `suffixes` lists suffixes of several labels; otherwise the last label is the suffix.
    """
    suffix = F.substring_index(host, ".", -1)
    for several in sorted(suffixes, key=len):
        suffix = F.when((host == several) | host.endswith(f".{several}"), F.lit(several)).otherwise(suffix)
    labels = F.length(suffix) - F.length(F.translate(suffix, ".", "")) + 1
    return suffix, F.array_join(F.reverse(F.slice(F.reverse(F.split(host, r"\.")), F.lit(1), labels + 1)), ".")


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))


def _shrunk(level: DataFrame, key: str, parents: DataFrame, parent: str) -> DataFrame:
    """Beta posterior of each key of a level, under a prior whose mean is the posterior mean of the key's parent.

    The prior's weight, in pages, follows from how widely the keys under one suffix scatter around their parents
    (method of moments). Where they agree, small keys are pulled hard towards the parent.
    """
    level = level.join(parents.select(parent, F.col("mean").alias("prior")), parent)
    variance = F.col("prior") * (1 - F.col("prior"))
    found = F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("prior")) ** 2)
    between = (found - F.sum(variance)) / F.nullif(F.sum((F.col("n") - 1) * variance), F.lit(0.0))
    weight = F.when(between > 0, F.greatest(F.lit(1.0), 1 / F.when(between > 1e-4, between).otherwise(1e-4) - 1))
    weights = level.groupBy("suffix").agg(F.coalesce(weight, F.lit(1e4)).alias("weight"))
    total = F.col("n") + F.col("weight")
    mean = (F.col("bad") + F.col("weight") * F.col("prior")) / total
    return level.join(weights, "suffix").select(key, mean.alias("mean"), total.alias("total"))


def host_reputation(outcomes: DataFrame, suffixes: list[str]) -> DataFrame:
    """Posterior share of bad pages per host, from labelled pages (`host`, `bad` as 0 or 1).

    Hosts are shrunk towards their registered domain, domains towards their suffix, and suffixes towards an even
    chance that weighs two pages. Returns `host`, `mean` and `total`, the weight of the host's pages and of its prior.
    Rows with a null host or outcome don't count. Pages are summed by host before anything is shuffled.
    """
    suffix, domain = registered_domain(F.col("host"), suffixes)
    labelled = outcomes.where("host is not null and bad is not null")
    hosts = labelled.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    hosts = hosts.select("host", suffix.alias("suffix"), domain.alias("domain"), "n", "bad")
    domains = _summed(hosts, "domain", "suffix")
    ends = _summed(domains, "suffix").select("suffix", ((F.col("bad") + 1) / (F.col("n") + 2)).alias("mean"))
    return _shrunk(hosts, "host", _shrunk(domains, "domain", ends, "suffix"), "domain")


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, allow: list[str], block: list[str], suffixes: list[str],
    bad_share: float = 0.5, deviations: float = 1.645, url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every page; columns of these names are replaced.

    The longest fitting rule decides. Without one, a page is blocked if its host's share of bad pages exceeds
    `bad_share` even at the lower bound of the posterior, `deviations` standard deviations below its mean. Hosts without
    labelled pages are allowed, and so are null urls and urls without a host.
    """
    host, path = url_parts(F.col(url))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.withColumns({"host": host, "path": path}).select(*own, "host", "path")
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), allow + block))
    mean, total = F.col("mean"), F.col("total")
    lower = mean - deviations * F.sqrt(mean * (1 - mean) / (total + 1))
    bad = unused_name(pages.columns, "bad_host")
    blocked = host_reputation(outcomes, suffixes).where(lower > bad_share).select(F.col("host").alias(bad))
    by_rule = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    by_host = F.when(F.col(bad).isNotNull(), "block").otherwise("allow")
    joined = judged.join(blocked, F.col("host") == F.col(bad), "left")
    return joined.select(*own, "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"))
