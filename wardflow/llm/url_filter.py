"""Which web addresses to fetch or keep: rules first, gradient-boosted trees for the rest.

A rule allows or blocks a host with all its subdomains, below a path. Rules never cover the
whole web, so trees learn from the addresses that rules do cover and judge the others. They
see lexical features only, which cost no look-up: lengths, depth, shares of digits and
hyphens, the entropy of the letters, numbers of parameters, and how common and how often
blocked a host's last part is. These suffix statistics come from half of the covered
addresses and the trees from the other half; otherwise a rare suffix would give its label
away. Statistics count all of their half. The trees are fitted on ``TRAINING_URLS`` of
theirs at most, chosen by a hash of the address; allowed and blocked ones weigh the same in
total, as the rules' share of blocked addresses says nothing about the rest of the web.

Defined results: a NULL address, or one without ``://``, has an empty host and path and fits
no rule. If all covered addresses have one verdict, the others get it too; if there are none,
they are allowed. Repeated rows are judged alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_input, staged

TRAINING_URLS = 50_000
TREES, DEPTH, RATE = 20, 4, 0.3
#: Addresses counted towards a suffix's block rate before any is seen, at the rate of all.
PRIOR = 20
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEXICAL = ["url_length", "host_length", "path_length", "host_parts", "depth", "digits", "hyphens", "entropy", "parameters", "has_fragment", "file_name"]
SUFFIX = ["suffix_seen", "suffix_blocked"]


def host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, in small letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """rule and verdict of the longest rule that fits (of equally long ones, that with the longer host), or NULL.

    A rule is a host and the beginning of a path, such as ``example.org/forum/``, with its verdict."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda x: (len(x[0]), x[0].find("/"))):  # later ones come first
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """The features that an address shows by itself; all 0 for NULL."""
    text = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))

    def share(letters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, letters, ""))) / length

    def bits(letter: Column) -> Column:  # what a letter adds to the entropy
        part = (F.length(text) - F.length(F.replace(text, letter, F.lit("")))) / length
        return -part * F.log2(part)

    return {
        "url_length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
        "host_parts": F.size(F.split(host, r"\.")), "depth": F.size(F.split(path, "/")) - 1,
        "digits": share("0123456789"), "hyphens": share("-_"),
        "entropy": F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda a, x: a + F.when(x == "", 0.0).otherwise(bits(x))),
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]*=")), "has_fragment": F.contains(text, F.lit("#")),
        "file_name": F.regexp_like(path, F.lit(r"\.[A-Za-z0-9]+$")),
    }


def suffix_statistics(covered: DataFrame, blocked: float) -> DataFrame:
    """For each last part of a host in ``covered`` (suffix, blocked): how common it is, and its share of blocked addresses,
    which starts from ``blocked``."""
    counts = covered.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("blocked").alias("of_them"))
    return counts.select(F.col("suffix").alias("of"), F.log1p("n").alias("suffix_seen"),
                         ((F.col("of_them") + PRIOR * blocked) / (F.col("n") + PRIOR)).alias("suffix_blocked"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], keep: Sequence[str] = ("page_id",), url: str = "url") -> DataFrame:
    """The columns ``keep``, host, path, rule, verdict ('allow' or 'block') and score, the trees' probability of 'block'.

    The score is NULL where the covered addresses do not show both verdicts."""
    parts = pages.select(*keep, F.col(url).alias("__url")).withColumns({"host": host(F.col("__url")), "path": path(F.col("__url"))})
    found = parts.withColumn("__fit", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("suffix", F.substring_index("host", ".", -1))
    covered = found.filter("__fit is not null").select("__url", "host", "path", "suffix", (F.col("__fit.verdict") == "block").cast("int").alias("blocked"), F.xxhash64("__url").alias("h"))
    counts = {x["blocked"]: x["count"] for x in covered.groupBy("blocked").count().collect()}
    result = [*keep, "host", "path", F.col("__fit.rule").alias("rule")]
    if len(counts) < 2:
        only = "block" if 1 in counts else "allow"
        return found.select(*result, F.coalesce("__fit.verdict", F.lit(only)).alias("verdict"), F.lit(None).cast("double").alias("score"))

    blocked = counts[1] / sum(counts.values())
    statistics = staged(suffix_statistics(covered.filter("h % 2 = 0"), blocked), "url-suffixes")

    def with_features(urls: DataFrame) -> DataFrame:
        numbers = {name: x.cast("double") for name, x in lexical_features(F.col("__url"), F.col("host"), F.col("path")).items()}
        joined = urls.join(statistics, F.col("suffix") == F.col("of"), "left").withColumns(numbers)
        return VectorAssembler(inputCols=LEXICAL + SUFFIX, outputCol="features").transform(joined.fillna({"suffix_seen": 0.0, "suffix_blocked": blocked}))

    # A threshold on the hash keeps about TRAINING_URLS of the other half, in one partition that every tree reads again.
    share = min(1.0, 2 * TRAINING_URLS / sum(counts.values()))
    chosen = covered.filter(f"h % 2 <> 0 and pmod(shiftright(h, 8), 1000000) < {share} * 1000000")
    training = staged(with_features(chosen).select(
        "features", F.col("blocked").cast("double").alias("label"), F.when(F.col("blocked") == 1, 0.5 / blocked).otherwise(0.5 / (1 - blocked)).alias("weight")).coalesce(1), "url-features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=RATE, weightCol="weight", seed=1).fit(training)
    scored = trees.transform(with_features(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*result, F.coalesce("__fit.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")


#: Rules of the ready-to-run job: a language edition of two sites of example.com, and of all .net sites.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on the address of every page."""
    return judge_urls(read_input(spark, root, "pages"), RULES)
