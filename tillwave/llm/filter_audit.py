"""How corpus filters interact: what each removes, depending on the filters before it.

Five filters are audited in every order: A too few words, B too repetitive, C too many
capitals, D special characters, E a copy of an earlier document. A and B are read off the
document-term matrix; since a filter judges a document by its text alone, the documents can
be counted by the set of filters they fail, and every order is worked out on those counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwave.llm.term_matrix import row_totals, shared_codes, term_shards
from tillwave.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SPECIAL = r"[#$%&*|]"


def failed_filters(docs: DataFrame) -> DataFrame:
    """Documents counted by text, id, language and the filters ``ABCD`` they fail.

    Returns ``digest`` (of the text), ``doc_id``, ``part`` (the language, empty if null),
    ``fails`` and ``rows``. A null text is empty. Repeated rows add up here, so that a
    group of copies leaves each task as few rows.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    marks = F.concat(F.when(100 * capitals > MAX_CAPITALS_PERCENT * F.length(text), "C").otherwise(""),
                     F.when(text.rlike(SPECIAL), "D").otherwise(""))
    rows = docs.select("text", "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), marks.alias("marks"))
    totals = row_totals(term_shards(rows, shared_codes(docs))).select("document.*", "words", "distinct_words")
    fails = F.concat(F.when(F.col("words") < MIN_WORDS, "A").otherwise(""),
                     F.when(100 * F.col("distinct_words") < MIN_DISTINCT_PERCENT * F.col("words"), "B").otherwise(""),
                     "marks")
    return (totals.groupBy("digest", "doc_id", "part", fails.alias("fails"))
            .agg(F.count(F.lit(1)).alias("rows")))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per language by the set of filters they fail: ``part``, ``fails`` (letters
    in order), ``documents``, ``good`` and ``toxic`` (those labelled so).

    A document fails E if a smaller id has the same text; rows that share the smallest id
    all pass, and a null id counts as the largest. Where an id has several labels, any of
    them counts; null labels and ids don't.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = failed_filters(docs).join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
    # One row per text and combination of language and labels, however many copies there are.
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "rows")
    groups = (rows.groupBy("digest", "part", "fails", "good", "toxic")
              .agg(F.sum("rows").alias("rows"), F.min(place).alias("first")))
    least = F.min(F.struct("first.unknown", "first.doc_id")).over(Window.partitionBy("digest"))
    originals = F.when(F.struct("first.unknown", "first.doc_id").eqNullSafe(least), F.col("first.rows")).otherwise(0)
    split = groups.withColumn("originals", originals).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("fails", F.col("originals").alias("rows")),
            F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("rows") - F.col("originals")).alias("rows")))))
    return (split.groupBy("part", "col.fails")
            .agg(F.sum("col.rows").alias("documents"), F.sum(F.col("col.rows") * F.col("good")).alias("good"),
                 F.sum(F.col("col.rows") * F.col("toxic")).alias("toxic")))


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``.

    ``kept`` documents are left after the step and ``removed`` went in it; ``redundant``
    ones fail its filter but were gone before, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the labelled ones among the removed. ``shapley``
    is what the step's filter removes over all orders together: a document that fails k
    filters is removed by each of them in one k-th of the orders.
    """
    steps = (counts.withColumn("filter_order", F.explode(F.array(*[F.lit(o) for o in ORDERS])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails_here = F.contains("fails", letter)
    gone_before = _any_of(F.substring("filter_order", F.lit(1), F.col("step") - 1))
    removed = fails_here & ~gone_before

    def total(condition: Column, value: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    shares = F.col("documents") * F.expr(f"{len(ORDERS)} div greatest(length(fails), 1)")
    return (steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step"))
            .agg(total(~fails_here & ~gone_before).alias("kept"), total(removed).alias("removed"),
                 total(fails_here & gone_before).alias("redundant"),
                 total(F.col("fails") == letter).alias("unique_fails"),
                 total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
                 F.sum(F.when(fails_here, shares).otherwise(0)).cast("long").alias("shapley")))


def _any_of(letters: Column) -> Column:
    """True if ``fails`` holds any of ``letters``."""
    return F.call_function("translate", F.col("fails"), letters, F.lit("")) != F.col("fails")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents in every order of the filters."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return audit_orders(failure_counts(docs, labels))


# The same audit in SQL (DuckDB), document by document.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id
  FROM documents),
judged AS (
  SELECT t.doc_id, part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         CASE WHEN len(words) < 100 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 10 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN t.doc_id > first_id THEN 'E' ELSE '' END AS fails
  FROM texts t LEFT JOIN labels l ON t.doc_id = l.doc_id),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
removals AS (
  SELECT part, good, toxic, fails, filter_order, count(*) AS n,
         (SELECT min(instr(filter_order, x.f)) FROM letters x WHERE contains(fails, x.f)) AS gone_at
  FROM judged, orders GROUP BY ALL),
steps AS (SELECT *, substr(filter_order, step, 1) AS f FROM removals, (SELECT unnest([1, 2, 3, 4, 5]) AS step)),
shares AS (
  SELECT part, f, CAST(sum(n) FILTER (gone_at = step) AS BIGINT) AS shapley FROM steps GROUP BY 1, 2)
SELECT part, filter_order, step,
       CAST(coalesce(sum(n) FILTER (gone_at IS NULL OR gone_at > step), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(n) FILTER (gone_at = step), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum(n) FILTER (contains(fails, f) AND gone_at < step), 0) AS BIGINT) AS redundant,
       CAST(coalesce(sum(n) FILTER (fails = f), 0) AS BIGINT) AS unique_fails,
       CAST(coalesce(sum(n) FILTER (gone_at = step AND good), 0) AS BIGINT) AS good_lost,
       CAST(coalesce(sum(n) FILTER (gone_at = step AND toxic), 0) AS BIGINT) AS toxic_lost,
       coalesce(any_value(shapley), 0) AS shapley
FROM steps LEFT JOIN shares USING (part, f) GROUP BY 1, 2, 3
"""
