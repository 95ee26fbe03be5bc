"""Filter pages by url rules and, where no rule speaks, by the reputation of their host.

Pages that a rule decides are labelled outcomes. Hosts have few of them, so a host's
share of blocked pages is shrunk towards its registered domain's, that towards its
suffix's and that towards the overall share, each by a beta-binomial prior whose
strength is estimated from how much the shares really differ. A page is blocked when
even the lower bound of its host's share is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.sources.tables import table_path

#: (host, path prefix, verdict); a rule also covers the subdomains of its host.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))


def url_host(url: str | Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct (rule, verdict), or null."""
    longest = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [(((host == h) | host.endswith("." + h)) & path.startswith(p),
             F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in longest]
    return reduce(lambda found, x: F.coalesce(found, F.when(*x)), fits,
                  F.lit(None).cast("struct<rule:string,verdict:string>"))


def site_levels(host: Column, suffixes: Sequence[str] = ()) -> tuple[Column, Column]:
    """Suffix and registered domain (the suffix and one more label) of a host.

    The suffix is the last label, or one of ``suffixes`` (such as ``co.uk``) if it ends so.
    """
    name = F.regexp_replace(host, r":\d*$", "")
    suffix = F.substring_index(name, ".", -1)
    for s in sorted(suffixes, key=len):
        suffix = F.when((name == s) | name.endswith("." + s), F.lit(s)).otherwise(suffix)
    labels = F.length(suffix) - F.length(F.replace(suffix, F.lit("."), F.lit(""))) + 2
    parts = F.split(name, r"\.")
    return suffix, F.array_join(F.slice(parts, F.greatest(F.size(parts) - labels + 1, F.lit(1)),
                                        labels), ".")


def prior_strength(groups: DataFrame) -> float:
    """Pseudo-count of the beta prior around ``prior``, by moments over (n, bad, prior).

    Shares that differ no more than chance give a strong prior, others a weak one.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    members, spread, chance, pairs = groups.filter("n > 0").agg(
        F.count("*"), F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2),
        F.sum(F.col("n") * noise), F.sum(F.col("n") * (F.col("n") - 1) * noise)).first()
    # the priors come from these groups, which hides part of the spread when they are few
    within = (spread * members / max(members - 1, 1) - chance) / pairs if pairs else 0.0
    return 1.0 / min(max(within, 1e-3), 0.5) - 1.0


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior (``a``, ``b``) of each host's share of bad pages.

    ``outcomes`` has one row per page: host and bad (true, false, or null if unknown).
    """
    suffix, domain = site_levels(F.col("host"), suffixes)
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("n"),
                                          F.count(F.when(F.col("bad"), 1)).alias("bad"))
             .withColumns({"suffix": suffix, "domain": domain}))
    seen, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0) + 1.0) / ((seen or 0) + 2.0)
    above = None
    for key in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        level = hosts.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        level = (level.withColumn("prior", F.lit(overall)) if above is None
                 else level.join(above, key[:-1]))
        # what is not known about the level above makes the prior weaker still
        chance = F.col("prior") * (1 - F.col("prior"))
        doubt = chance / (prior_strength(level) + 1) + (F.col("doubt") if above else F.lit(0.0))
        weight = F.greatest(chance / doubt - 1, F.lit(0.01))
        level = level.withColumns({"a": F.col("prior") * weight + F.col("bad"),
                                   "b": (1 - F.col("prior")) * weight + F.col("n") - F.col("bad")})
        total = F.col("a") + F.col("b")
        above = level.select(*key, (F.col("a") / total).alias("prior"),
                             (F.col("a") * F.col("b") / total ** 2 / (total + 1)).alias("doubt"))
    return level.select("host", "a", "b")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               suffixes: Sequence[str] = (), block_above: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to pages with a ``url``.

    ``rules`` is a short list; the longest fitting one decides. Other pages are blocked
    if their host's share of blocked pages, less ``deviations`` standard deviations,
    is above ``block_above``. A null url or one without ``://`` has empty host and path and
    is judged like any other host. Repeated rows count as rows; an empty table stays empty.
    """
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*columns, url_host("url").alias("host"), url_path("url").alias("path"))
    judged = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    outcomes = judged.select("host", (F.col("_rule.verdict") == "block").alias("bad"))
    total = F.col("a") + F.col("b")
    share = F.col("a") / total
    bound = share - deviations * F.sqrt(share * (1 - share) / (total + 1))
    verdicts = host_reputation(outcomes, suffixes).select(
        "host", F.when(bound > block_above, "block").otherwise("allow").alias("_verdict"))
    return judged.join(verdicts, "host", "left").select(
        *columns, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "_verdict").alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
