"""Allow or block URLs by rules and, where no rule fits, by how their characters read.

Everything runs as DataFrame operations. URLs that a rule allows and URLs that
a rule blocks train two character models of variable order: the probability of
a character after its context is smoothed towards that after the context one
shorter, down to an even spread. A URL without a rule is judged by the
difference of its two log-likelihoods per character. The threshold is set on
ruled URLs that the models did not see, halfway between the two classes in
units of their spread.

A missing URL, or one without ``://``, has an empty host and path, so no rule
fits; an empty URL has a difference of zero. Without URLs of both classes to
learn from, URLs without a rule are allowed. Repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.workers import prepare
from tunelake.sources.tables import read_table

#: (verdict, host and path prefix); the longest fitting rule decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Characters of context at most.
ORDER = 3
#: Weight of the shorter context's probability, in observations.
SMOOTHING = 2.0

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START = "\u0002"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(url: Column) -> Column:
    """Each character of a URL with up to ORDER characters before it, as one string of ORDER + 1."""
    chars = F.split(F.concat(F.lit(_START * ORDER), url), "")
    return F.transform(F.sequence(F.lit(1), F.char_length(url)), lambda i: F.array_join(F.slice(chars, i, ORDER + 1), ""))


def character_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log-probability of the gram's last character under the allowed model less the blocked one.

    ``grams`` holds (gram, allow, block) with the counts of each class; grams
    that only occur elsewhere have counts of zero and are smoothed.
    """
    alphabet = grams.agg(F.count_distinct(F.substring("gram", ORDER + 1, 1))).first()[0] + 1
    out = grams.select("gram", F.lit(1.0 / alphabet).alias("p_allow"), F.lit(1.0 / alphabet).alias("p_block"))
    for order in range(ORDER + 1):
        gram = F.substring("gram", ORDER + 1 - order, order + 1)
        context = F.substring("gram", ORDER + 1 - order, order)
        seen = grams.groupBy(gram.alias("g")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        around = grams.groupBy(context.alias("c")).agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        out = out.withColumn("g", gram).withColumn("c", context).join(seen, "g").join(around, "c")
        out = out.select("gram", *[
            ((F.col(k) + SMOOTHING * F.col(f"p_{k}")) / (F.col(f"all_{k}") + SMOOTHING)).alias(f"p_{k}")
            for k in ("allow", "block")
        ])
    return out.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """(page_id, host, path, rule, verdict, ratio) for every row of ``pages``.

    ``ratio`` is the mean log-likelihood difference per character, null where a rule decides.
    """
    prepare(pages.sparkSession)
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    ).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    # One row per distinct URL: a URL repeated on a third of all pages is read once.
    urls = rows.where(F.length("url") > 0).groupBy("url").agg(
        F.min("fit.verdict").alias("verdict"), F.count("*").alias("n")
    ).withColumn("tuning", F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(5)) == 0)
    # The URLs are few bytes but many characters, so they are spread over all cores before they are cut up.
    urls = urls.repartition(pages.sparkSession.sparkContext.defaultParallelism)
    learn = lambda verdict: F.when((F.col("verdict") == verdict) & ~F.col("tuning"), F.col("n")).otherwise(0)
    positions = urls.withColumn("allow", learn("allow")).withColumn("block", learn("block")).withColumn(
        "gram", F.explode(_grams(F.col("url")))
    )
    grams = positions.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).checkpoint(eager=True)
    ratios = (
        positions.where(F.col("tuning") | F.col("verdict").isNull()).select("url", "verdict", "n", "gram")
        .join(character_ratios(grams), "gram")
        .groupBy("url").agg(F.first("verdict").alias("verdict"), F.first("n").alias("n"), F.avg("ratio").alias("ratio"))
        .checkpoint(eager=True)
    )
    threshold = _threshold(ratios)
    judged = ratios.where(F.col("verdict").isNull()).select(F.col("url").alias("_url"), "ratio")
    allowed = F.lit(True) if threshold is None else F.coalesce("ratio", F.lit(0.0)) >= threshold
    return rows.join(judged, F.col("url") == F.col("_url"), "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(allowed, "allow").otherwise("block")).alias("verdict"), "ratio",
    )


def _threshold(ratios: DataFrame) -> float | None:
    """The ratio as many standard deviations from one class's mean as from the other's."""
    weight = F.sum("n")
    mean = F.sum(F.col("n") * F.col("ratio")) / weight
    square = F.sum(F.col("n") * F.col("ratio") * F.col("ratio")) / weight
    stats = {
        r.verdict: (r.mean, r.square) for r in
        ratios.where(F.col("verdict").isNotNull()).groupBy("verdict").agg(mean.alias("mean"), square.alias("square")).collect()
    }
    if len(stats) < 2:
        return None
    (a, a2), (b, b2) = stats["allow"], stats["block"]
    spread_a, spread_b = (max(x2 - x * x, 1e-12) ** 0.5 for x, x2 in ((a, a2), (b, b2)))
    return (a * spread_b + b * spread_a) / (spread_a + spread_b)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of all crawled pages."""
    return judge_urls(read_table(spark, root, "pages"))
