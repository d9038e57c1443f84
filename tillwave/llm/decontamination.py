"""Finding benchmark items inside training documents.

A containment search with MinHash, partitioned by size: items are grouped by the number
of their shingles (five words each), and for every size class the documents are cut into
overlapping windows of twice that size. A short item then faces a window of like size
instead of a long document, so its MinHash values agree with the window's at a rate that
does not fall with the document's length. Windows that share a value with an item are
checked exactly: the share of the item's shingles found there must reach 0.8. Items of
fewer than five words have no shingle; they are found as exact sequences of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.frames import packed, stored, text_slices
from tillwave.llm.shingles import SHINGLE_WORDS, minhashes, shingle_codes, words
from tillwave.sources.tables import read_table

CONTAINMENT = 0.8
# An item contained at the threshold agrees with its window in about one value of five;
# that none of 64 agrees happens about once in a million times.
VALUES = 64
# The filter that windows pass before any shuffle: 2^26 bits (8 MB) however many items
# there are. Its words are gathered on the driver, at most 2^20 rows.
FILTER_BITS = 26
_PROBES = (0, 32)


def size_class(shingles: int) -> int:
    """The smallest power of two that holds ``shingles``."""
    return 1 << (shingles - 1).bit_length()


def _keys(values: np.ndarray, size: int) -> np.ndarray:
    """64-bit keys of MinHash values (a column per function) in one size class."""
    place = np.arange(values.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys = (values.astype(np.uint64) + place + np.uint64(size)) * np.uint64(0xBF58476D1CE4E5B9)
    return (keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _sequence_keys(codes: np.ndarray, count: int) -> np.ndarray:
    """64-bit keys of word sequences, apart from those of all size classes."""
    return _keys(codes[:, None], (1 << 32) + count)[:, 0]


def _positions(keys: np.ndarray) -> list[np.ndarray]:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return [(keys >> np.uint64(shift)) & mask for shift in _PROBES]


def benchmark_signatures(items: DataFrame) -> DataFrame:
    """``item_id``, ``size`` (its class), ``shingles`` (distinct) and ``keys`` per item.

    An item under five words has its number of words, negated, as class and their sequence as
    its one shingle. Null texts and texts without a word are left out.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"item_id": [], "size": [], "shingles": [], "keys": []}
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                count = len(words(text or ""))
                if not count:
                    continue
                codes = np.unique(shingle_codes([text], min(count, SHINGLE_WORDS))[0])
                if count < SHINGLE_WORDS:
                    size, keys = -count, _sequence_keys(codes, count)
                else:
                    size = size_class(len(codes))
                    keys = _keys(minhashes(codes, np.array([0, len(codes)]), VALUES), size)[0]
                rows["item_id"].append(item)
                rows["size"].append(size)
                rows["shingles"].append(codes.view(np.int64))
                rows["keys"].append(keys.view(np.int64))
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("item_id", pa.int64()), ("size", pa.int32()),
                ("shingles", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))]))

    return items.select("item_id", "text").mapInArrow(
        sign, "item_id long, size int, shingles array<long>, keys array<long>")


def _filter_bits(signatures: DataFrame) -> np.ndarray:
    """A Bloom filter of all keys, as bytes."""
    mask = (1 << FILTER_BITS) - 1
    key = F.explode("keys").alias("key")
    places = signatures.select(key).select(F.explode(F.array(*[
        F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(mask)) for shift in _PROBES])).alias("bit"))
    bit = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    table = places.groupBy(F.shiftright("bit", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    filled = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    filled[table.column("place").to_numpy()] = table.column("bits").to_numpy()
    return filled.view(np.uint8)


def _windows(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of ``size`` shingles that never cross texts: text of each, start, end."""
    counts = -(-np.diff(starts) // size)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = starts[text] + number * size
    return text, begin, np.minimum(begin + size, starts[text + 1])


def _known(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys are in the filter."""
    hits = np.ones(keys.shape, dtype=bool)
    for at in _positions(keys):
        hits &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1) > 0
    return hits


def suspect_windows(docs: DataFrame, sizes: list[int], bits: np.ndarray) -> DataFrame:
    """Windows of documents that may hold an item: ``row_key``, ``doc_id``, ``keys`` (those
    in the filter) and ``shingles`` (of the window and one block on either side).

    For the classes of short items the window is the whole text, and ``shingles`` are its
    word sequences in the filter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        schema = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64()),
                            ("keys", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_slices(texts):
                codes, starts = shingle_codes([t or "" for t in texts[start:end]])
                rows = {name: [] for name in schema.names}
                values = None
                for count in (-size for size in sizes if size < 0):
                    sequences, first = shingle_codes([t or "" for t in texts[start:end]], count)
                    keys = _sequence_keys(sequences, count)
                    hits = np.flatnonzero(_known(keys, known))
                    owner = np.searchsorted(first, hits, side="right") - 1
                    for i in np.unique(owner):
                        found = hits[owner == i]
                        rows["row_key"].append(batch.column("row_key")[start + i].as_py())
                        rows["doc_id"].append(batch.column("doc_id")[start + i].as_py())
                        rows["keys"].append(np.unique(keys[found]).view(np.int64))
                        rows["shingles"].append(np.unique(sequences[found]).view(np.int64))
                for size in (size for size in sizes if size > 0):
                    text, begin, stop = _windows(codes, starts, size)
                    if not len(text):
                        break
                    values = minhashes(codes, np.append(begin, stop[-1]), VALUES)
                    # A window is a block and the next one of the same text.
                    paired = np.append(text[1:] == text[:-1], False)
                    values[:-1][paired[:-1]] = np.minimum(values[:-1], values[1:])[paired[:-1]]
                    keys = _keys(values, size)
                    hits = _known(keys, known)
                    for i in np.flatnonzero(hits.any(axis=1)):
                        first, last = starts[text[i]], starts[text[i] + 1]
                        near = codes[max(first, begin[i] - size):min(last, begin[i] + 3 * size)]
                        rows["row_key"].append(batch.column("row_key")[start + text[i]].as_py())
                        rows["doc_id"].append(batch.column("doc_id")[start + text[i]].as_py())
                        rows["keys"].append(keys[i][hits[i]].view(np.int64))
                        rows["shingles"].append(np.unique(near).view(np.int64))
                yield pa.RecordBatch.from_pydict(rows, schema=schema)

    return (docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
            .mapInArrow(search, "row_key long, doc_id long, keys array<long>, shingles array<long>"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """Benchmark items found in documents: ``row_key``, ``doc_id``, ``item_id`` and
    ``containment``, the largest share of the item's shingles found in one stretch.

    One row per document and item, repeated rows counting once. Null, empty and clean
    documents give no row; case and punctuation do not count. An item of one or two common
    words is found in every text that holds them.
    """
    signatures = stored(benchmark_signatures(benchmark), "benchmark-signatures")
    sizes = sorted(r["size"] for r in signatures.select("size").distinct().collect())
    windows = suspect_windows(docs, sizes, _filter_bits(signatures))
    index = signatures.select("item_id", F.explode("keys").alias("key"), F.col("shingles").alias("item"))
    met = windows.select("row_key", "doc_id", "shingles", F.explode("keys").alias("key")).join(index, "key")
    found = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    return (met.select("row_key", "doc_id", "item_id", found.alias("containment"))
            .where(F.col("containment") >= threshold)
            .groupBy("row_key", "doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; columns unchanged."""
    leaks = find_leaks(docs, benchmark).select("row_key").distinct()
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), packed(docs))
    return rows.join(leaks, "row_key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, tables_dir, "documents"),
                      read_table(spark, tables_dir, "benchmark")).drop("row_key")
