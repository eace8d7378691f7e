"""URL filtering by rules and by what is known of hosts.

A host's share of bad pages is estimated from its own labelled pages and from a beta prior whose mean
is the estimate for its registered domain, which in turn leans on its suffix and that on all pages.  How
strongly each level leans on the next is learnt from how much shares differ within it.  A host is blocked
when even the lower bound of its share is too high, so a few bad pages of an unknown host do not suffice.
A host without labelled pages is judged by what is known of its domain, or else of its suffix or all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.text import ascii_lower, light
from feeledger.storage import materialize

#: Prior strengths, in labelled pages, stay within these bounds.
WEAKEST, STRONGEST = 2.0, 1_000.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_of(host: Column) -> Column:
    """The last two labels of a host, without a port."""
    return F.substring_index(F.substring_index(host, ":", 1), ".", -2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL.

    rules: a short list of ``host/path`` with a verdict each.  A rule fits its host and all subdomains, if the
    path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _strength(groups: DataFrame) -> tuple[float, float]:
    """The overall share of bad pages, and the prior strength that explains how it varies over ``groups``."""
    n, bad, squares, count, spread = groups.agg(F.sum("n"), F.sum("bad"), F.sum(F.col("n") * F.col("n")), F.count("*"), F.sum(F.col("bad") * F.col("bad") / F.col("n"))).first()
    if not n:
        return 0.5, WEAKEST
    share = (bad + 0.5) / (n + 1)
    free = n - squares / n - (count - 1)
    if free <= 0:
        return share, WEAKEST
    # Moments of a beta-binomial: the sum of n * (own share - overall share)**2 beyond what chance gives.
    excess = (spread - bad * bad / n) / (share * (1 - share)) - (count - 1)
    correlation = min(max(excess / free, 1 / (STRONGEST + 1)), 1 / (WEAKEST + 1))
    return share, 1 / correlation - 1


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """From labelled pages (``host``, ``bad`` boolean) to ``level``, ``name``, ``n``, ``bad``, ``share`` and its ``lower`` bound.

    The levels are ``host``, ``domain``, ``suffix`` and ``all`` (with an empty name).  Above hosts, share and
    bound are those of a host of which nothing more is known than that it belongs there.  The bound lies
    ``deviations`` standard deviations below the mean.  Rows with a NULL in either column are left out;
    repeated rows count each.
    """
    usable = outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull())
    hosts = usable.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = materialize(hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", F.substring_index("domain", ".", -1)))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    pages = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).where("n > 0")
    share, of_suffix = _strength(suffixes)
    of_domain, of_host = _strength(domains)[1], _strength(hosts)[1]
    mean = lambda prior, strength: (F.col("bad") + prior * strength) / (F.col("n") + strength)
    suffixes = suffixes.withColumn("share", mean(F.lit(share), of_suffix))
    domains = domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix").withColumn("share", mean(F.col("prior"), of_domain))
    hosts = hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain").withColumn("share", mean(F.col("prior"), of_host))

    def level(table: DataFrame, kind: str, name: Column, strength: float, below: list[float]) -> DataFrame:
        # Variance as a part of share * (1 - share), the most there can be; each level below adds its part of what is left.
        part = 1 / (F.col("n") + strength + 1)
        for s in below:
            part = part + (1 - part) / (s + 1)
        deviation = F.sqrt(F.col("share") * (1 - F.col("share")) * part)
        return table.select(F.lit(kind).alias("level"), name.alias("name"), "n", "bad", "share", F.greatest(F.lit(0.0), F.col("share") - deviations * deviation).alias("lower"))

    found = level(hosts, "host", F.col("host"), of_host, [])
    found = found.unionByName(level(domains, "domain", F.col("domain"), of_domain, [of_host]))
    found = found.unionByName(level(suffixes, "suffix", F.col("suffix"), of_suffix, [of_domain, of_host]))
    return found.unionByName(level(pages.withColumn("share", F.lit(share)), "all", F.lit(""), 1, [of_suffix, of_domain, of_host]))


def _bad_hosts(hosts: DataFrame, reputation: DataFrame, most_bad: float) -> DataFrame:
    """Those of the distinct ``host`` whose lower bound, at the nearest level with labelled pages, lies above ``most_bad``."""
    known = materialize(reputation.select("level", "name", "lower"))
    found = hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", F.substring_index("domain", ".", -1))
    for level in ("host", "domain", "suffix"):
        found = found.join(light(known.where(F.col("level") == level).select(F.col("name").alias(level), F.col("lower").alias(f"{level}_lower"))), level, "left")
    overall = known.where("level = 'all'").first()
    named = F.col("host").rlike(r"[^0-9.:](:[0-9]*)?$")  # the last numbers of an IP address are no domain
    above = F.coalesce(F.when(named, F.coalesce("domain_lower", "suffix_lower")), F.lit(overall["lower"] if overall else 0.0))
    return found.where(F.coalesce("host_lower", F.when(F.col("host") != "", above)) > most_bad).select("host")


def judge(pages: DataFrame, rules: dict[str, str], reputation: DataFrame, most_bad: float = 0.2) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every row's ``url``.

    A rule decides where one fits.  Otherwise a page is blocked if its host's lower bound lies above
    ``most_bad``.  A host without labelled pages has the bound of its domain, or else of its suffix or of all
    pages.  An empty host, which a NULL url has, is judged by its own pages only.  Without any labelled page
    all are allowed.  Repeated rows are judged each; other columns are ignored.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    blocked = light(materialize(_bad_hosts(parsed.select("host").distinct(), reputation, most_bad))).withColumn("bad_host", F.lit(True))
    ruled = parsed.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).join(blocked, "host", "left")
    own = F.when(F.col("bad_host"), "block").otherwise("allow")
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), own) if rules else own
    return ruled.select("page_id", "host", "path", "rule", by_rule.alias("verdict"))
