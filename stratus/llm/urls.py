"""Accept or reject URLs by rules, and by a character language-model ratio where no rule fits.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from stratus.llm.tables import kept

ORDER = 5  # characters of context at most
LEAST = 2  # times a context must have been seen to be used
# (rule, verdict); of those that fit, the longest decides.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#`` with A-Z lowered, and the path after it.

    Both are empty for a null URL or one without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def whole_url(url: Column, host: Column) -> Column:
    """The URL with A-Z lowered in its scheme and host, where case means nothing; empty for a null URL."""
    at = F.instr(url, "://") + 3
    parts = F.concat(_lower(F.substring(url, F.lit(1), at - 1)), host, F.substring(url, at + F.length(host), F.length(url)))
    return F.when(at > 3, parts).otherwise(F.coalesce(url, F.lit("")))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path the URL's starts with; else null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def characters(text: Column, order: int) -> Column:
    """Each character with the ``order`` characters before it; texts begin with blanks and end with a line end."""
    padded = F.concat(F.lit(" " * order), text, F.lit("\n"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(order + 1)))


def character_ratios(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """For each run of ``order`` characters and the next one, the log ratio of its probabilities in two models.

    ``grams``: ``gram``, ``good`` and ``bad`` (how often accepted and rejected
    texts have it; both may be 0).  A model's estimate with a context of k
    characters mixes its counts with the estimate for k-1, which weighs as much
    as the number of different characters seen there (Witten and Bell).
    Contexts that are too rare leave the estimate to the shorter ones.
    """
    out = grams
    estimate = {side: F.lit(1 / 256) for side in ("good", "bad")}
    for k in range(order + 1):
        own = F.substring("gram", order + 1 - k, k + 1)
        context = F.substring("gram", order + 1 - k, k)
        seen = grams.groupBy(own.alias("own"), context.alias("context")).agg(F.sum("good").alias("good_n"), F.sum("bad").alias("bad_n"))
        around = Window.partitionBy("context")
        for side in estimate:
            seen = seen.withColumn(f"{side}_all", F.sum(f"{side}_n").over(around)).withColumn(
                f"{side}_kinds", F.count(F.when(F.col(f"{side}_n") > 0, 1)).over(around))
        out = out.withColumn("own", own).join(seen.drop("context"), "own")
        for side, shorter in estimate.items():
            total, kinds = F.col(f"{side}_all"), F.col(f"{side}_kinds")
            mixed = (F.col(f"{side}_n") + kinds * shorter) / (total + kinds)
            out = out.withColumn(f"{side}_p", F.when(total >= LEAST, mixed).otherwise(shorter))
        out = out.select("gram", "good", "bad", "good_p", "bad_p")
        estimate = {side: F.col(f"{side}_p") for side in estimate}
    return out.select("gram", F.log(F.col("good_p") / F.col("bad_p")).alias("ratio"))


def judged(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to each URL.

    A rule that fits decides.  Other URLs get the verdict of two character
    models, learned from the URLs that rules accept and reject, query string and
    all: ``score`` is the mean log ratio of their characters' probabilities, and
    the threshold lies where the two kinds are best told apart.  Without URLs of both kinds
    there is nothing to learn, and what no rule rejects is allowed.  Input
    columns with these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    out = pages.drop("score").withColumn("url text", whole_url(F.col(url), host)).withColumn("host", host).withColumn("path", path)
    out = out.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules))
    urls = out.select(F.col("url text").alias("text"), ruled.alias("ruled")).groupBy("text").agg(
        F.count(F.when(F.col("ruled") == "allow", 1)).alias("good"), F.count(F.when(F.col("ruled") == "block", 1)).alias("bad"))
    urls = kept(urls, "urls")
    each = urls.select("text", "good", "bad", F.explode(characters(F.col("text"), ORDER)).alias("gram"))
    grams = kept(each.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "grams")
    ratios = character_ratios(grams)
    # Spark judges ``each`` by the size of ``urls``, which is far smaller, and would broadcast it.
    scores = each.hint("merge").join(ratios, "gram").groupBy("text").agg(
        F.avg("ratio").alias("score"), F.first("good").alias("good"), F.first("bad").alias("bad"))
    scores = kept(scores, "url scores")
    least = threshold(scores)
    out = out.join(scores.select(F.col("text").alias("url text"), "score"), "url text", "left")
    model = F.when(F.col("score") < least, "block").otherwise("allow") if least is not None else F.lit("allow")
    return out.withColumn("verdict", F.coalesce(ruled, model)).drop("url text")


def threshold(scores: DataFrame, steps: int = 2000) -> float | None:
    """The score that best parts accepted from rejected texts, both kinds weighing the same."""
    kinds = scores.where("good + bad > 0")
    low, high, good, bad = kinds.agg(F.min("score"), F.max("score"), F.sum("good"), F.sum("bad")).first()
    if not good or not bad:
        return None
    width = (high - low) / steps or 1.0
    bins = kinds.groupBy(F.floor((F.col("score") - low) / width).alias("bin")).agg(
        (F.sum("bad") / bad - F.sum("good") / good).alias("gain")).orderBy("bin").collect()
    best = reduce(lambda s, b: (s[0] + b["gain"], *max((s[1], s[2]), (s[0] + b["gain"], b["bin"] + 1))), bins, (0.0, 0.0, 0))
    return low + best[2] * width
