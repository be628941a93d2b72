"""URL filter by host reputation, with allow and block rules that go first.

Reputation is the share of bad pages, estimated by empirical Bayes. Where pages have no outcomes of
their own, the rules label those that they decide, so that what is blocked on a host, its domain or suffix
speaks about its other pages. The outcomes of labelled pages are counted for each host, registered domain and suffix. From the top down, each level's rate is the
mean of a beta-binomial posterior whose prior is centred on the level above; how strongly it pulls is
fitted to how much rates differ within that level. A host is blocked if even a low bound of its bad
share is above ``max_bad``, so that few or chance outcomes never block a host.

Defined results: a null URL or one without ``://`` has an empty host and path. Hosts without labelled
pages inherit the rates above them. Repeated pages are judged, and count, one by one; with no
outcomes at all everything is allowed. Columns that are added replace those of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import stored

#: Common public suffixes of two names.
LONG_SUFFIXES = ("ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                 "com.hk", "com.mx", "com.sg", "com.tr", "com.tw", "edu.au", "edu.cn", "gov.au", "gov.uk", "ne.jp", "net.au",
                 "or.jp", "org.au", "org.br", "org.uk")
#: Limits of a prior's strength, in pages.
WEAKEST, STRONGEST = 2.0, 1000.0


def url_host(url: Column | str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The suffix of a host and one name more. ``long_suffixes`` are those of two names, like ``co.uk``."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), F.substring_index(host, ".", -3)).otherwise(two)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (like ``example.org/en/``) that fits, and its verdict; nulls if none does.

    A rule fits its host and all subdomains of it, for paths that start with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for outcome, pattern in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def _posterior(counts: DataFrame, above: DataFrame | None = None, parent: str | None = None) -> DataFrame:
    """``counts`` with the prior of each group (``prior``, ``strength``) and its posterior mean (``rate``)."""
    if above is None:
        whole = counts.agg((F.sum("bad") / F.greatest(F.sum("n"), F.lit(1))).alias("prior"))
        counts = counts.crossJoin(F.broadcast(whole))  # one row
    else:
        counts = counts.join(above.select(parent, F.col("rate").alias("prior")), parent)
    # method of moments: what the squared distances exceed those of plain binomial counts by
    noise = F.col("prior") * (1 - F.col("prior"))
    spread = F.pow(F.try_divide("bad", "n") - F.col("prior"), F.lit(2)) * F.col("n")
    seen = F.col("n") > 0
    fitted = counts.agg(F.sum(F.when(seen, noise)).alias("noise"), F.sum(F.when(seen, spread)).alias("spread"),
                        F.sum(F.when(seen, noise * (F.col("n") - 1))).alias("room"))
    excess = F.col("spread") - F.col("noise")
    strength = F.when(excess > 0, F.greatest(F.lit(WEAKEST), F.least(F.lit(STRONGEST),
                                                                     F.try_divide("room", excess) - 1)))
    fitted = fitted.select(F.coalesce(strength, F.lit(STRONGEST)).alias("strength"))
    rate = (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength"))
    return counts.crossJoin(F.broadcast(fitted)).withColumn("rate", rate)  # one row


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES, sureness: float = 2.0) -> DataFrame:
    """``host``, the posterior mean ``rate`` of its bad pages and the low bound ``at_least``.

    ``outcomes`` has ``host`` and ``bad`` (1, 0, or null for a page that isn't labelled). The bound
    lies ``sureness`` standard deviations of the posterior below its mean.
    """
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
             .withColumn("domain", registered_domain(F.col("host"), long_suffixes))
             .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")))
    hosts = stored(hosts)  # every level is read several times
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    by_suffix = stored(_posterior(suffixes))
    by_domain = stored(_posterior(domains, by_suffix, "suffix"))
    rated = _posterior(hosts.drop("suffix"), by_domain, "domain")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("strength") + 1))
    return rated.select("host", "rate", F.greatest(F.lit(0.0), F.col("rate") - sureness * deviation).alias("at_least"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), bad: Column | None = None, max_bad: float = 0.5,
               url: str = "url", **options) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` are pairs of a verdict and a pattern. ``bad`` is the outcome of a page, from the columns of
    ``pages``: 1, 0 or null; without it, pages that a rule blocks are 1 and those that one allows are 0.
    ``options`` go to ``host_reputation``.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    rule, verdict = matching_rule(url_host(url), url_path(url), rules)
    outcome = (verdict == "block") if bad is None else bad
    reputation = host_reputation(pages.select(url_host(url).alias("host"), outcome.cast("int").alias("bad")), **options)
    judged = F.when(F.col("at_least") > max_bad, "block").otherwise("allow")
    return (pages.withColumn("host", url_host(url)).join(reputation, "host")
            .select(*pages.columns, "host", url_path(url).alias("path"), rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict")))
