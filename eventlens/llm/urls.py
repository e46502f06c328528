"""Accept or reject pages by their URLs.

Listed rules judge the hosts and paths they name. They also provide examples:
from the URLs they accept and reject, two character language models are
counted. Every other URL is judged by the ratio of its likelihoods under both
models, per character, against a limit that errs equally often on accepted and
on rejected examples.

The models are of variable order. The probability of a character after the
three before it leans on shorter contexts where the long one is rare. All of it
is counting and joining of n-grams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored
from eventlens.llm.text import unused

ORDER = 4
# Weight of the shorter context, in observations.
PRIOR = 4.0
# Probability of any character before anything is seen.
UNIFORM = 1 / 256

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered; empty if there is none."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or NULL.

    Rules are pairs of verdict and host with path, such as ``("allow",
    "org/")``. A rule fits its host and all subdomains where the path starts
    with the rule's.
    """
    fitting = []
    for verdict, rule in rules:
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        fitting.append(
            F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        )
    return F.array_max(F.array(*fitting))


def _ngrams(address: str) -> Column:
    """Each character of an address with the ``ORDER - 1`` before it; the end counts as one."""
    signs = F.split(F.concat(F.lit("\x02" * (ORDER - 1)), F.col(address), F.lit("\x03")), "")
    return F.transform(
        F.sequence(F.lit(0), F.char_length(address)),
        lambda i: F.concat(*(F.get(signs, i + n) for n in range(ORDER))),
    )


def _log_ratios(ngrams: DataFrame) -> DataFrame:
    """``ngram`` and ``ratio``: log of its last character's probability if accepted over that if rejected.

    ``ngrams`` has the number of times each n-gram stands in accepted and in
    rejected examples.
    """
    total = ngrams.agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).first()
    sides = ("accepted", "rejected")
    scored = ngrams.select("ngram", *(F.lit(UNIFORM).alias(f"p_{side}") for side in sides))
    for n in range(1, ORDER + 1):
        counts = ngrams.groupBy(F.right("ngram", F.lit(n)).alias("end")).agg(*(F.sum(s).alias(s) for s in sides))
        scored = scored.withColumn("end", F.right("ngram", F.lit(n))).join(counts, "end")
        if n == 1:
            scored = scored.withColumns({f"all_{s}": F.lit(total[s] or 0) for s in sides})
        else:
            context = F.left("end", F.lit(n - 1)).alias("context")
            contexts = counts.groupBy(context).agg(*(F.sum(s).alias(f"all_{s}") for s in sides))
            scored = scored.withColumn("context", F.left("end", F.lit(n - 1))).join(contexts, "context").drop("context")
        scored = scored.withColumns(
            {f"p_{s}": (F.col(s) + PRIOR * F.col(f"p_{s}")) / (F.col(f"all_{s}") + PRIOR) for s in sides}
        ).select("ngram", *(f"p_{s}" for s in sides))
    return scored.select("ngram", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def _limit(scored: DataFrame) -> float:
    """The ratio below which as large a share of accepted examples falls as of rejected ones lies above.

    Ratios are counted in hundredths, at most 20 either way.
    """
    bins = (
        scored.groupBy(F.round(F.greatest(F.lit(-20), F.least(F.lit(20), F.col("ratio"))), 2).alias("ratio"))
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        .orderBy("ratio")
        .collect()
    )
    accepted, rejected = sum(b.accepted for b in bins), sum(b.rejected for b in bins)
    if not accepted or not rejected:
        return -math.inf
    low, high = 0, rejected
    for row in bins:
        if low / accepted >= high / rejected:
            return row.ratio
        low += row.accepted
        high -= row.rejected
    return bins[-1].ratio


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], *, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``ratio``.

    ``rule`` is the longest rule that fits, or NULL, and gives the verdict,
    ``allow`` or ``block``. Other pages get theirs from ``ratio``, the mean log
    ratio of the characters of host and path under the models of allowed and
    blocked URLs. Where the rules fit no page of either kind, nothing else is
    blocked.

    A NULL URL, or one without ``://``, has an empty host and path and is
    judged like any other. Repeated pages each get their own row. Columns of
    ``pages`` named like the added ones are replaced.
    """
    address = unused(pages, "address")
    split = pages.drop("host", "path", "rule", "verdict", "ratio").withColumns({"host": url_host(url), "path": url_path(url)})
    split = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    split = split.withColumn(address, F.concat("host", "path"))

    verdict = F.col("rule.verdict")
    addresses = stored(
        split.groupBy(F.col(address).alias("address")).agg(
            F.count(F.when(verdict == "allow", 1)).alias("accepted"), F.count(F.when(verdict == "block", 1)).alias("rejected")
        ),
        "url_addresses",
    )
    standing = addresses.withColumn("ngram", F.explode(_ngrams("address")))
    ngrams = stored(
        standing.groupBy("ngram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "url_ngrams"
    )
    scored = stored(
        standing.join(_log_ratios(ngrams), "ngram")
        .groupBy("address")
        .agg(F.avg("ratio").alias("ratio"), F.first("accepted").alias("accepted"), F.first("rejected").alias("rejected")),
        "url_ratios",
    )
    judged = F.when(F.col("ratio") >= _limit(scored), "allow").otherwise("block")
    return (
        split.join(scored.select(F.col("address").alias(address), "ratio"), address)
        .withColumn("verdict", F.coalesce(verdict, judged))
        .withColumn("rule", F.col("rule.rule"))
        .drop(address)
    )
