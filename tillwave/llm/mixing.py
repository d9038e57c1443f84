"""Mixing document sources to target weights.

Words are counted per source, each source gets a target number of words, and every
document is emitted ``floor(rate)`` times plus once more with probability equal to the
rate's fraction, where rate = target / source size. The draw is a hash of the document,
so a rerun or a retried task emits the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwave.llm.frames import packed, stored
from tillwave.operators.enrich import bounded_broadcast
from tillwave.sources.tables import read_table

# Runs of anything but a space, tab, line feed, vertical tab, form feed or return.
WORD = r"[^\x20\x09-\x0D]+"
# Source weights in order of source name, repeating.
WEIGHTS = (5, 2, 1)
# The mix holds this share of all words, and no source more than so many times its size.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 20_250_101


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per document (``source``, ``size``). Sources in code-point
    order, null last, get the weights in turn. A source's target is its weight's share,
    but at most ``max_repeats`` times its size; what is cut off is shared again among
    the others. That fixed point is ``min(level * weight, cap)`` with one common level.
    With the sources sorted by cap / weight, the level that results if exactly the
    sources before a row are capped is largest at the true boundary, so a maximum over
    running sums finds it without iterating. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    weighted = (sources.withColumn("weight", weight)
                .withColumn("cap", F.col("source_size") * max_repeats))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
              .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("source_size").over(everything) * total_share
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighted.withColumn("level", (total - capped) / weight_left)
    level = F.max("level").over(everything)
    return (levels.withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("level") * F.col("weight"), F.col("cap")).alias("target")))


def _draw(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on ``key`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))


def plan_mix(docs: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """One row per document with the copies the mix takes of it.

    Returns ``row`` (the document as a struct), ``size``, ``source_size``, ``target``
    and ``copies``. A null source is a source of its own; null and empty texts have size
    0 and, with a source that has words, still get their copies; a source without words
    gets none. Repeated rows get equal draws. Only the per-source totals are shuffled,
    so a source holding most rows is pre-aggregated in every task; the totals are
    broadcast if they are provably small.
    """
    sized = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = bounded_broadcast(stored(source_targets(sized, **shares), "source-targets")
                                .withColumnRenamed("source", "target_source"))
    rows = docs.select(packed(docs), F.col("source").alias("doc_source"),
                       word_count(F.col("text")).alias("size"),
                       _draw(F.xxhash64("doc_id", "text"), seed).alias("draw"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return (rows.join(targets, F.col("doc_source").eqNullSafe(F.col("target_source")))
            .select("row", "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(docs: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """The mix itself: each document as often as the plan takes it, columns unchanged."""
    planned = plan_mix(docs, seed, **shares).where("copies > 0")
    return (planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document: ``doc_id``, ``size``, ``source_size``,
    ``target`` (its source's) and ``taken`` (words, repeats counted)."""
    return plan_mix(read_table(spark, tables_dir, "documents")).select("row.doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))
