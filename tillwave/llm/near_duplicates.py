"""Near-duplicate documents: a similarity join on shingles of five words.

Two texts are linked if the Jaccard similarity of their shingle sets is at least 0.8.
Texts with equal shingle sets form one class first, so exact copies cost one row each.
MinHash bands propose pairs of classes; a Bayesian test compares MinHash values step by
step and drops a pair once the similarity is unlikely to reach the threshold; the
shingle sets of all others are compared exactly.

Candidates come in two passes. First each text meets the best-connected text of every band
it shares, usually the original of the others, so a group of n near copies costs about n
comparisons. Texts of different groups that still share a band are then searched again
without loss, by their rarest shingles. That settles the groups. How many texts of its group
each text is linked with is counted from all their shingle sets, block by block; the pairs
themselves are never rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.frames import map_texts, packed, stored
from tillwave.llm.shingles import minhashes, shingle_codes
from tillwave.sources.tables import read_table

THRESHOLD = 0.8
# 25 bands of 5 values: a pair at the threshold shares a band with probability 0.99995.
BANDS, BAND_VALUES = 25, 5
STEP = 25
# A pair is dropped when the posterior probability of reaching the threshold falls below this.
TOLERANCE = 0.001
# Texts are sorted into classes of size; each reaches this many times its smallest size.
SIZE_STEP = 1.03
# Shingles of compared texts a Python worker keeps (8 bytes each) before it starts afresh.
CACHED_SHINGLES = 4_000_000
# Most texts and shingles, on average, of the blocks in which a group is compared with itself.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1_000_000
# Distinct shingles by which two blocks are compared at a time.
COMPARED_SHINGLES = 4096


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """Matches a pair needs after 25, 50, ... compared values to stay a candidate.

    With a uniform prior the similarity after m matches in n values is Beta(m+1, n-m+1);
    the probability that it exceeds t equals P(Binomial(n + 1, t) <= m).
    """
    least = {}
    for n in range(STEP, BANDS * BAND_VALUES + 1, STEP):
        tail, m = 0.0, 0
        while m <= n:
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                break
            m += 1
        least[n] = m
    return least


def row_key(docs: DataFrame):
    """A key that only repeated rows (same id, same text) share; nulls allowed."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document ``row_key``, ``doc_id``, ``set_id`` (equal for equal shingle sets, null
    without words), ``bands`` (a key per band) and ``sketch`` (a byte per MinHash value)."""

    def sign(texts: list[str]) -> dict[str, object]:
        codes, starts = shingle_codes(texts)
        values = minhashes(codes, starts, BANDS * BAND_VALUES)
        keys = np.zeros((len(texts), BANDS), dtype=np.uint64)
        for k in range(BAND_VALUES):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND_VALUES][:, :BANDS]
            keys ^= keys >> np.uint64(31)
        keys += np.arange(BANDS, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        sets = [None if a == b else _set_id(codes[a:b])
                for a, b in zip(starts[:-1], starts[1:])]
        low = (values & 0xFF).astype(np.uint8)
        return {"set_id": sets, "bands": list(keys.view(np.int64)), "sketch": [r.tobytes() for r in low]}

    return map_texts(docs.select(row_key(docs).alias("row_key"), "doc_id", "text"), "text",
                     "set_id long, bands array<long>, sketch binary", sign)


def _set_id(codes: np.ndarray) -> int:
    """A signed 64-bit number that depends on the distinct codes alone."""
    distinct = np.unique(codes)
    mixed = np.stack([distinct * np.uint64(0xD6E8FEB86659FD93), distinct >> np.uint64(7)])
    total = mixed.sum(axis=1, dtype=np.uint64)
    return int((total[:1] ^ total[1:]).view(np.int64)[0])


def _shared_bands(classes: DataFrame) -> DataFrame:
    """``set_id``, ``band`` and ``sharing`` (classes in it) for bands of several classes."""
    members = classes.select("set_id", F.explode("bands").alias("band"))
    sizes = stored(members.groupBy("band").agg(F.count(F.lit(1)).alias("sharing")).where("sharing > 1"),
                   "band-sizes")
    return stored(members.join(sizes, "band").select("set_id", "band", "sharing"), "shared-bands")


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of each class and the hub of every band it shares.

    The hub is the class that meets the most others over all its bands. Copies edited in
    different places are less like each other than like their original, which is the hub.
    """
    reach = shared.groupBy("set_id").agg(F.sum("sharing").alias("reach"))
    hubs = (shared.join(reach, "set_id").groupBy("band")
            .agg(F.max(F.struct("reach", "set_id")).alias("top")).select("band", F.col("top.set_id").alias("hub")))
    return (shared.join(hubs, "band").where("set_id != hub")
            .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct())


def _unsettled(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``set_id`` and ``root`` of the texts that share a band with a text of another root."""
    rooted = stored(shared.join(roots.toDF("set_id", "root"), "set_id", "left")
                    .select("set_id", F.coalesce("root", "set_id").alias("root"), "band"), "rooted-bands")
    several = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return rooted.join(several.where("low < high").select("band"), "band").select("set_id", "root").distinct()


def crossing_pairs(left: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of texts with different roots that may reach the threshold.

    ``left`` has ``set_id``, ``root`` and ``text``. Two texts that reach it share one of
    their rarest shingles: if the first one they share, rarest first, stood too far back in
    either, too few would follow. Edited copies of one text have rare shingles of their own
    there, so those below the threshold seldom meet. No pair at the threshold is missed.
    """
    rare = _rare_shingles(left)
    # Texts of one root never pair, so each key joins the texts outside its largest root
    # with all of its texts: a large group meets only its few outsiders, not itself.
    largest = (rare.groupBy("key", "root").agg(F.count(F.lit(1)).alias("texts")).groupBy("key")
               .agg(F.count(F.lit(1)).alias("roots"), F.max(F.struct("texts", "root")).alias("top"))
               .where("roots > 1").select("key", F.col("top.root").alias("largest")))
    met = stored(rare.join(largest, "key"), "crossing-shingles")
    outside = met.where("root != largest").drop("largest")
    both = outside.alias("x").join(met.alias("y"), "key").where("x.root != y.root")
    within = (F.least("x.rest", "y.rest") + 0.001) * (1 + THRESHOLD) >= (F.col("x.size") + F.col("y.size")) * THRESHOLD
    return both.where(within).select(F.least("x.set_id", "y.set_id").alias("a"),
                                     F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """``texts`` with ``text`` replaced by its distinct shingles, ``codes``, and their number, ``size``."""

    def distinct(texts: list[str]) -> dict[str, object]:
        codes, starts = shingle_codes(texts)
        sets = [np.unique(codes[a:b]).view(np.int64) for a, b in zip(starts[:-1], starts[1:])]
        return {"size": [len(s) for s in sets], "codes": sets}

    return stored(map_texts(texts, "text", "size long, codes array<long>", distinct), "shingle-sets")


def _rare_shingles(left: DataFrame) -> DataFrame:
    """The shingles by which a text can meet others: ``set_id``, ``root``, ``size`` (distinct
    shingles), ``rest`` (those from this one on, rarest first) and ``key``, which stands for
    the shingle and the two texts' classes of size.

    Texts of m and n shingles reach threshold t if they share t / (1 + t) * (m + n), so
    ``rest`` bounds the size of the partners a shingle can lead to. Shingles of a single
    root come first in the order and lead to none.
    """

    def size_class(size):
        return F.floor(F.log(size) / log(SIZE_STEP))

    sets = _shingle_sets(left)
    codes = sets.select("set_id", "root", "size", F.explode("codes").alias("code"))
    crossing = (codes.groupBy("code").agg(F.count(F.lit(1)).alias("texts"), F.min("root").alias("low"),
                                          F.max("root").alias("high"))
                .where("low < high").select("code", "texts"))
    ordered = codes.join(crossing, "code").groupBy("set_id", "root", "size").agg(
        F.array_sort(F.collect_list(F.struct("texts", "code"))).alias("codes"))
    placed = (ordered.select("set_id", "root", "size", F.size("codes").alias("known"), F.posexplode("codes"))
              .withColumn("rest", F.col("known") - F.col("pos")))
    least = F.ceil(F.col("size") * THRESHOLD - 0.001)
    most = F.floor(F.least(F.col("size") / THRESHOLD, F.col("rest") * (1 + 1 / THRESHOLD) - F.col("size")) + 0.001)
    own = size_class(F.col("size"))
    return (placed.withColumn("least", least).withColumn("most", most).where("least <= most")
            .withColumn("other", F.explode(F.sequence(size_class(F.col("least")), size_class(F.col("most")))))
            .select("set_id", "root", "size", "rest",
                    F.xxhash64("col.code", F.least(own, "other"), F.greatest(own, "other")).alias("key")))


def _prune(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose MinHash values leave the threshold within reach."""
    least = least_matches()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8)
                           .reshape(-1, BANDS * BAND_VALUES) for c in ("sketch_a", "sketch_b"))
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, dtype=np.int64)
            for end, needed in least.items():
                step = slice(end - STEP, end)
                matches[alive] += (left[alive, step] == right[alive, step]).sum(axis=1)
                alive = alive[matches[alive] >= needed]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    sketches = classes.select("set_id", "sketch")
    both = (pairs.join(sketches.toDF("a", "sketch_a"), "a")
            .join(sketches.toDF("b", "sketch_b"), "b").select("a", "b", "sketch_a", "sketch_b"))
    return both.mapInArrow(keep, "a long, b long")


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose shingle sets, taken from the whole texts, reach the threshold."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = {}, 0

        def shingles(set_id: int, text: pa.Scalar) -> np.ndarray:
            nonlocal held
            if set_id not in known:
                if held > CACHED_SHINGLES:
                    known.clear()
                    held = 0
                known[set_id] = np.unique(shingle_codes([text.as_py()])[0])
                held += len(known[set_id])
            return known[set_id]

        for batch in batches:
            kept = []
            sides = [zip(batch.column(c).to_pylist(), batch.column(f"text_{c}")) for c in ("a", "b")]
            for i, (left, right) in enumerate(zip(*sides)):
                a, b = shingles(*left), shingles(*right)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if shared >= THRESHOLD * (len(a) + len(b) - shared):
                    kept.append(i)
            yield batch.select(["a", "b"]).take(pa.array(kept, type=pa.int64()))

    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(exact, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node its links reach, for every linked node.

    Every round gives each node the smallest root among its neighbours and then that
    root's own root, so long chains shrink by half; each round's labels are written to
    the shared folder. Ends when no label changes.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).toDF("node", "near"), "links")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("near")).alias("root")), "labels")
    while True:
        near = edges.join(labels.toDF("near", "near_root"), "near").groupBy("node").agg(
            F.min("near_root").alias("near_root"))
        best = labels.join(near, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near_root").alias("via"))
        jumped = best.join(labels.toDF("via", "via_root"), "via", "left").select(
            "node", "old", F.least("via", F.coalesce("via_root", "via")).alias("root"))
        step = stored(jumped, "labels")
        labels = step.select("node", "root")
        if step.where("root != old").isEmpty():
            return labels


def _linked_texts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which shingle sets of ``left`` (rows) and ``right`` (columns) reach the threshold."""
    sizes = np.array([len(s) for s in left + right])
    _, place, uses = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(sizes)), sizes)
    # Shingles of one text are shared with none; the others are numbered anew.
    several = uses > 1
    text, place = text[several[place]], (np.cumsum(several) - 1)[place[several[place]]]
    order = np.argsort(place, kind="stable")
    text, place = text[order], place[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float64)
    for first in range(0, int(several.sum()), COMPARED_SHINGLES):
        start, end = np.searchsorted(place, [first, first + COMPARED_SHINGLES])
        has = np.zeros((len(sizes), COMPARED_SHINGLES), dtype=np.float32)
        has[text[start:end], place[start:end] - first] = 1
        shared += has[:len(left)] @ has[len(left):].T
    return shared >= THRESHOLD * (sizes[:len(left), None] + sizes[None, len(left):] - shared)


def link_counts(texts: DataFrame) -> DataFrame:
    """``set_id`` and ``links``, the number of other texts of its root that reach the threshold.

    ``texts`` has ``set_id``, ``root`` and ``text``. Each group is dealt to blocks of bounded
    size and every two blocks meet in a task of their own, so no group is left to one task.
    """

    def count(blocks: pa.Table) -> pa.Table:
        ids, sets = [], []
        for members in blocks.column("members"):
            ids.append(members.values.field("set_id").to_numpy(zero_copy_only=False))
            sets.append([codes.values.to_numpy() for codes in members.values.field("codes")])
        if len(ids) == 2:
            linked = _linked_texts(*sets)
            found = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
        elif blocks.column("low")[0] == blocks.column("high")[0]:
            found = _linked_texts(sets[0], sets[0]).sum(axis=1) - 1
        else:  # the other block has no texts
            found = np.zeros(len(ids[0]), dtype=np.int64)
        return pa.table({"set_id": np.concatenate(ids), "links": found.astype(np.int64)})

    sets = _shingle_sets(texts)
    dealt = sets.groupBy("root").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    blocks = (sets.join(dealt, "root").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
              .groupBy("root", "blocks", "block").agg(F.collect_list(F.struct("set_id", "codes")).alias("members")))
    met = (blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "members"))
    return (met.groupBy("root", "low", "high").applyInArrow(count, "set_id long, links long")
            .groupBy("set_id").agg(F.sum("links").alias("links")))


def _groups(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signed documents, one row per shingle set, and the root of each linked set."""
    signed = stored(signatures(docs), "signatures")
    worded = signed.where("set_id is not null")
    # Written, so that no later join is moved below this aggregate, where all copies would meet.
    classes = stored(worded.groupBy("set_id").agg(
        F.min("row_key").alias("row_key"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "text-classes")
    shared = _shared_bands(classes)
    near = _linked(_hub_pairs(shared), classes, docs)
    left = _texts(_unsettled(shared, components(near)), classes, docs)
    far = _linked(crossing_pairs(left), classes, docs)
    return signed.select("row_key", "doc_id", "set_id"), classes, components(near.union(far))


def _linked(candidates: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The candidate pairs that reach the threshold."""
    pairs = stored(_prune(candidates, classes), "candidate-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return stored(_verify(pairs, _texts(involved, classes, docs)), "links")


def _texts(wanted: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``wanted``, which has a ``set_id`` per row, with one ``text`` of each set."""
    shown = classes.select("set_id", "row_key").join(wanted, "set_id")
    texts = docs.select(row_key(docs).alias("row_key"), "text").join(shown, "row_key")
    return texts.select(*wanted.columns, "text").dropDuplicates(["set_id"])


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest document id of its
    group of near copies), ``copies`` (documents with its shingle set, itself included) and
    ``links`` (other texts, copies aside, that are at least 0.8 like it).

    A group is everything connected by links. Texts without words, null ones included,
    match nothing and stand alone; a null id stays null. Repeated rows are copies of each
    other and share a class. Case and punctuation do not count.
    """
    signed, classes, roots = _groups(docs)
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    grouped = roots.withColumnRenamed("node", "set_id")
    # Two texts that are a group have the one link that made them one.
    larger = grouped.groupBy("root").agg(F.count(F.lit(1)).alias("texts")).where("texts > 2").select("root")
    degree = link_counts(_texts(grouped.join(larger, "root").select("set_id", "root"), classes, docs))
    rooted = stored(sets.join(grouped, "set_id", "left").join(degree, "set_id", "left")
                    .withColumn("links", F.coalesce("links", F.when(F.col("root").isNotNull(), 1)))
                    .withColumn("root", F.coalesce("root", "set_id")), "rooted-classes")
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = stored(rooted.join(ids, "root").select("set_id", "class_id", "copies", "links"),
                   "class-ids")
    return signed.join(named, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("links", F.lit(0)).alias("links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near copies: the smallest id.

    Columns are unchanged. Texts without words stay, repeated rows of them once.
    """
    signed, _, roots = _groups(docs)
    # Copies are reduced to one row per set before the join, so no large group meets there.
    sets = signed.groupBy(F.coalesce("set_id", "row_key").alias("node")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    kept = sets.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("group")).agg(
        F.min("first").alias("first"))
    rows = docs.select(row_key(docs).alias("row_key"), packed(docs))
    return (rows.join(kept.select("first.row_key"), "row_key").dropDuplicates(["row_key"])
            .select("row.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
