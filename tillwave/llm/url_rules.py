"""Filtering URLs by listed rules and by association rules mined from them.

Listed rules (a host and a path prefix, allow or block) decide the URLs they fit. Those
URLs then serve as labels: FP-growth mines token combinations that go with a verdict,
rules below a support and a confidence are pruned, and the URLs no listed rule fits get
the verdict of their most confident mined rule, found through an inverted index on tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.frames import packed, stored
from tillwave.operators.enrich import bounded_broadcast
from tillwave.sources.tables import read_table

# (host and path prefix, verdict). A rule fits its host and all subdomains.
LISTED_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6
# For URLs without any matching rule.
DEFAULT_VERDICT = "allow"
# Host labels and this many path segments are mined in any combination. A rule holds at most
# one of the segments below them, which bounds its length however deep paths go.
PATH_SEGMENTS = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
    A-Z in lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty likewise."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column,
                rules: tuple[tuple[str, str], ...] = LISTED_RULES) -> Column:
    """The longest listed rule that fits, else null. Made for lists of up to some hundreds."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        on_host = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, and all path segments with their
    place, digits folded to ``0`` so that page numbers do not split a pattern."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    segments = F.split(F.ltrim(path, F.lit("/")), "/")
    parts = F.transform(segments, lambda t, i: F.concat(
        F.when(i < PATH_SEGMENTS, F.lit("path")).otherwise(F.lit("deep")), i.cast("string"), F.lit(":"), F.regexp_replace(t, "[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, parts), lambda t: ~F.endswith(t, F.lit(":"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from ``tokens`` to ``verdict``: ``antecedent`` (sorted tokens),
    ``verdict``, ``confidence``, ``support``.

    Each deep path segment makes a further basket with the URL's other tokens, marked by a
    plus sign. Sets with that segment are so counted once per URL, and their rules are exact;
    sets of marked tokens alone are not, and are left to the URL's own basket. Every labelled URL counts. The number of rules depends on the support, not on the
    number of URLs. Without labelled URLs there are no rules.
    """
    def is_deep(token: Column) -> Column:
        return F.startswith(token, F.lit("deep"))

    deep = F.filter("tokens", is_deep)
    own = F.array_append(F.filter("tokens", lambda t: ~is_deep(t)), F.concat(F.lit("verdict="), F.col("verdict")))
    marked = F.transform(own, lambda t: F.concat(F.lit("+"), t))
    baskets = labelled.select(F.explode(F.concat(
        F.array(own), F.transform(deep, lambda t: F.array_append(marked, t)))).alias("items"))
    urls, further = labelled.agg(F.count("*"), F.coalesce(F.sum(F.size(deep)), F.lit(0))).first()
    share = urls / (urls + further) if urls else 1.0
    model = FPGrowth(itemsCol="items", minSupport=min_support * share,
                     minConfidence=min_confidence).fit(baskets)
    target = F.element_at("consequent", 1)
    counted = F.exists("antecedent", is_deep) | ~F.exists("antecedent", lambda t: F.startswith(t, F.lit("+")))
    return (model.associationRules
            .where(F.ltrim(target, F.lit("+")).startswith("verdict=") & counted)
            .select(F.array_sort(F.transform("antecedent", lambda t: F.ltrim(t, F.lit("+")))).alias("antecedent"),
                    F.substring_index(target, "=", -1).alias("verdict"), "confidence",
                    (F.col("support") / share).alias("support")))


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """The best mined rule of each distinct token set: ``tokens``, ``mined_verdict``,
    ``confidence``, ``mined_rule``.

    Each rule is indexed under its least frequent token, so a URL meets few rules beside
    those it matches. Best is most confident, then best supported, then longest, then
    first by its tokens.
    """
    sets = baskets.select("tokens").distinct()
    single = rules.where(F.size("antecedent") == 1)
    frequency = single.groupBy(F.element_at("antecedent", 1).alias("token")).agg(
        F.max(F.col("support") / F.col("confidence")).alias("share"))
    by_token = rules.select("*", F.explode("antecedent").alias("token")).join(
        F.broadcast(frequency), "token", "left")
    index = by_token.groupBy("antecedent", "verdict", "confidence", "support").agg(
        F.min(F.struct(F.coalesce("share", F.lit(0.0)).alias("share"), "token")).token.alias("token"))
    index = bounded_broadcast(stored(index, "url-rule-index"))
    matched = (sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .where(F.size(F.array_except("antecedent", "tokens")) == 0))
    best = F.max(F.struct("confidence", "support", F.size("antecedent").alias("n"),
                          "verdict", "antecedent"))
    return (matched.groupBy("tokens").agg(best.alias("best"))
            .select("tokens", F.col("best.verdict").alias("mined_verdict"), "best.confidence",
                    F.array_join("best.antecedent", " ").alias("mined_rule")))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = LISTED_RULES) -> DataFrame:
    """Every page with a verdict: ``row`` (the page as a struct), ``host``, ``path``,
    ``rule`` (the listed rule, else null), ``verdict``, ``mined_rule`` and ``confidence``.

    Null, empty and relative URLs have an empty host and path and get the default verdict,
    as do URLs no rule matches. Repeated pages are judged once each.
    """
    parts = pages.select(packed(pages), url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    judged = parts.select("*", listed_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                          url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    judged = judged.withColumn("listed", F.element_at(verdicts, F.col("rule")))
    mined = mine_rules(judged.where("rule is not null")
                       .select("tokens", F.col("listed").alias("verdict")))
    unlisted = judged.where("rule is null")
    matches = bounded_broadcast(stored(match_rules(unlisted, mined), "url-matches"))
    listed = judged.where("rule is not null").withColumns(
        {c: F.lit(None).cast(matches.schema[c].dataType) for c in ("mined_verdict", "confidence", "mined_rule")})
    found = unlisted.join(matches, "tokens", "left").unionByName(listed)
    return found.select("row", "host", "path", "rule",
                        F.coalesce("listed", "mined_verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
                        "mined_rule", "confidence")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that decided it."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence")
