"""I-Match fingerprints: hashes of a text's mid-frequency terms.

The lexicon holds the terms whose inverse document frequency lies in a band: neither
words that every text has nor words that hardly any has. Of a text only its distinct
lexicon terms count. Many random subsets of the lexicon are hashed, so that a text whose
terms changed in part keeps some of its hashes. Subsets come in eight sizes, from a quarter
of the lexicon down to 1/65536; a text is told by those in which it has few terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwave.llm.frames import stored
from tillwave.operators.enrich import bounded_broadcast

# ln(documents / documents with the term): terms in about 0.05% to 2% of all documents.
# A lexicon has at most (mean distinct terms per text) / 0.05% terms, whatever the corpus.
IDF_BAND = (3.9, 7.5)
# Random choices per subset size, and the bits of a choice that must be zero for each size.
# A hash of a term holds four choices of sixteen bits.
CHOICES, SIZES = 20, (2, 4, 6, 8, 10, 12, 14, 16)
# Terms a text may be expected to have in a subset for the subset to count. The sparsest
# subsets have no upper limit, so every text of many terms is told by some.
EXPECTED = (0.12, 3.0)
# Stands in every text and in the lexicon, so that a text without lexicon terms is kept.
_MARK = 0
# Near copies are known by their smallest hashes of five words in a row: so many of each text,
# where more than this share of all documents have one in common.
SHINGLE_WORDS, SIGNS, CROWD = 5, 4, 0.0002
# What a document that is like no other counts.
_WHOLE = 1 << 24


def text_terms(text: Column) -> Column:
    """Hashes of the distinct words of ``text``, in lower case; null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\W+")
    return F.transform(F.filter(F.array_distinct(words), lambda w: w != ""), lambda w: F.xxhash64(w))


def _signs(text: Column) -> Column:
    """The smallest hashes of five words in a row, of which near copies share most."""

    def shingles(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)]))
        return F.slice(hashes, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))

    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\W+")
    # Within a transform the words are split once, not for every shingle.
    return F.slice(F.array_sort(F.array_distinct(F.transform(F.array(words), shingles)[0])), 1, SIGNS)


def _weighted(texts: DataFrame) -> DataFrame:
    """``text`` and ``weight``: a large group of copies or near copies weighs about as much as
    one document, each of its texts a part."""
    signed = texts.select("text", _signs(F.col("text")).alias("signs"))
    least = max(1, int(CROWD * texts.count()))
    crowds = stored(signed.select(F.explode("signs").alias("sign")).groupBy("sign")
                    .agg(F.count(F.lit(1)).alias("crowd")).where(F.col("crowd") > least), "crowds")
    known = bounded_broadcast(crowds)
    for i in range(SIGNS):
        signed = (signed.withColumn(f"sign{i}", F.get("signs", F.lit(i)))
                  .join(known.toDF(f"sign{i}", f"crowd{i}"), f"sign{i}", "left"))
    crowd = F.greatest(F.lit(1), *[F.col(f"crowd{i}") for i in range(SIGNS)])
    return signed.select("text", F.ceil(F.lit(_WHOLE) / crowd).alias("weight"))


def lexicon(texts: DataFrame, band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """``term`` of every word of ``text`` within the band, from all rows of ``texts``.

    Large groups of copies and near copies count about once, so their words stay.
    """
    marked = F.array_append(text_terms(F.col("text")), F.lit(_MARK).cast("long"))
    counts = (_weighted(texts).select("weight", F.explode(marked).alias("term"))
              .groupBy("term").agg(F.sum("weight").alias("n")))
    counts = stored(counts, "term-counts")
    documents = counts.where(F.col("term") == _MARK).agg(F.max("n")).first()[0] or 0
    idf = F.log(F.lit(float(documents)) / F.col("n"))
    return counts.where(idf.between(*band) | (F.col("term") == _MARK)).select("term")


def _subset_hash(choice: int, bits: int) -> Column:
    """Order-free hash of a text's terms in one random subset: equal sets of distinct terms
    have equal sums, as hashing them in sorted order would tell."""
    draw = F.xxhash64("term", F.lit(choice // 4 + 1))
    chosen = F.shiftrightunsigned(draw, 16 * (choice % 4)).bitwiseAND(F.lit((1 << bits) - 1)) == 0
    return F.sum(F.when(chosen & (F.col("term") != _MARK), F.col("mixed")).otherwise(F.lit(0).cast("long")))


def fingerprint(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``texts`` with ``text`` replaced by ``print``: an array of subset hashes, null where a
    subset does not tell the text.

    The other columns must identify a row. Its first entry stands for the whole lexicon, or
    for the text itself where the text has no lexicon term. Equal texts have equal
    fingerprints; a null text counts as empty.
    """
    keys = [c for c in texts.columns if c != "text"]
    known = bounded_broadcast(stored(terms, "lexicon"))
    marked = F.array_append(text_terms(F.col("text")), F.lit(_MARK).cast("long"))
    rows = (texts.select(*keys, F.xxhash64(F.coalesce("text", F.lit(""))).alias("itself"),
                         F.explode(marked).alias("term")).join(known, "term")
            .withColumn("mixed", F.shiftrightunsigned(F.xxhash64("term"), 24)))
    parts = [(f"s{bits}_{choice}", bits, choice) for bits in SIZES for choice in range(CHOICES)]
    sums = rows.groupBy(*keys, "itself").agg(
        (F.count(F.lit(1)) - 1).alias("n"), F.sum("mixed").alias("all"),
        *[_subset_hash(choice, bits).alias(name) for name, bits, choice in parts])
    low, high = EXPECTED
    whole = F.when(F.col("n") > 0, F.xxhash64("all", "n")).otherwise(F.col("itself"))
    most = {bits: high * (1 << bits) for bits in SIZES} | {SIZES[-1]: float("inf")}
    told = [F.when((F.col(name) != 0) & F.col("n").between(low * (1 << bits), most[bits]),
                   F.right(F.hex(F.hash(name)), F.lit(8))) for name, bits, _ in parts]
    return sums.select(*keys, F.array(F.hex(whole), *told).alias("print"))


def as_text(print_: Column) -> Column:
    """A fingerprint as one string; subsets that do not tell the text stay empty."""
    return F.array_join(print_, "-", "")


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes among the subsets that tell either text, 0 to 1; 1 for texts
    with equal lexicon terms. It estimates the overlap of their lexicon terms."""
    pairs = F.arrays_zip(F.slice(left, 2, CHOICES * len(SIZES)).alias("a"),
                         F.slice(right, 2, CHOICES * len(SIZES)).alias("b"))
    told = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return (F.when(left[0] == right[0], F.lit(1.0))
            .otherwise(F.coalesce(F.try_divide(same, told), F.lit(0.0))))
