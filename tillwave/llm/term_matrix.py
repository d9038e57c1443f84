"""The document-term matrix of a corpus, in compressed sparse row (CSR) shards.

A dictionary gives every distinct word of the corpus one code. Codes are 63-bit hashes, so
each task encodes its own documents without looking words up elsewhere; one aggregate over
the words of all documents finds those that share a hash, and these few get negative codes
of their own. Equal codes therefore mean equal words, over the whole corpus.

A shard holds the rows of a few megabytes of text: row ``i`` has the words
``codes[offsets[i]:offsets[i + 1]]``, each with its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwave.llm.frames import packed

# What separates words: space, tab, line feed, vertical tab, form feed and return.
BLANKS = b" \t\n\x0b\x0c\r"
# Bytes of text in a shard, if no single document is longer.
SHARD_BYTES = 8_000_000
CODE_BITS = 63
# Keys of the two hashes, 16 characters each.
CODE_KEY, CHECK_KEY = "words of a text.", "the same, again."


def shared_codes(docs: DataFrame, bits: int = CODE_BITS) -> dict[bytes, int]:
    """Codes of the words in ``docs`` whose hash is also that of another word.

    With V distinct words about V² / 2^64 of them are expected: none in a small corpus,
    three among ten billion words, so the driver can hold them. A second, independent hash
    tells words of one code apart, so that no text has to be shuffled for this.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _vocabularies(batches):
            yield pa.record_batch({"code": _hashes(words, bits), "other": _hashes(words, 63, CHECK_KEY)})

    texts = docs.select("text")
    hashes = (texts.mapInArrow(run, "code long, other long").groupBy("code")
              .agg(F.min("other").alias("least"), F.max("other").alias("most")))
    clashes = [r["code"] for r in hashes.where("least != most").select("code").collect()]
    if not clashes:
        return {}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _vocabularies(batches):
            yield pa.record_batch({"word": words.filter(pa.array(np.isin(_hashes(words, bits), clashes)))
                                   .cast(pa.binary())})

    clashing = texts.mapInArrow(find, "word binary").distinct().orderBy("word").collect()
    return {bytes(r["word"]): -1 - i for i, r in enumerate(clashing)}


def term_shards(docs: DataFrame, codes: dict[bytes, int], bits: int = CODE_BITS) -> DataFrame:
    """CSR shards of ``docs``: ``documents`` (an array of the other columns as structs),
    ``offsets``, ``codes`` and ``counts``.

    ``codes`` are those of ``shared_codes`` over the same corpus. Null and empty texts are
    rows without words. No row is shuffled; a document is never split.
    """
    others = docs.select(packed(docs.drop("text"), "document"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in _byte_slices(batch.column(1)):
                rows = batch.column(0).slice(start, len(part))
                start += len(part)
                offsets, words, counts = _rows(part, codes, bits)
                yield pa.RecordBatch.from_arrays(
                    [_one_list(rows), _one_list(pa.array(offsets)), _one_list(pa.array(words)),
                     _one_list(pa.array(counts))], names=["documents", "offsets", "codes", "counts"])

    document = others.schema["document"].dataType.simpleString()
    return others.mapInArrow(run, f"documents array<{document}>, offsets array<int>, "
                                  "codes array<bigint>, counts array<int>")


def row_totals(shards: DataFrame) -> DataFrame:
    """Per row of the matrix its ``document``, the row sum ``words`` and the number of
    nonzero entries ``distinct_words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                offsets = batch.column(1)[i].values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(batch.column(2)[i].values.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i].values, pa.array(np.diff(sums[offsets])),
                     pa.array(np.diff(offsets).astype(np.int64))],
                    names=["document", "words", "distinct_words"])

    document = shards.schema["documents"].dataType.elementType.simpleString()
    return (shards.select("documents", "offsets", "counts")
            .mapInArrow(run, f"document {document}, words long, distinct_words long"))


def _byte_slices(texts: pa.Array) -> Iterator[pa.Array]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SHARD_BYTES, side="right")))
        yield texts.slice(start, end - start)
        start = end


def _vocabularies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for part in _byte_slices(batch.column(0)):
            yield _words(part)[1].dictionary


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """All words of ``texts`` in order, and the number of the text each stands in."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_binary())])
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    filled = ~np.isin(np.arange(256), list(BLANKS))[data]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    heads = np.unique(ends[:-1] - ends[0])
    heads = heads[heads < len(data)]
    first[heads] = filled[heads]
    starts = np.flatnonzero(first)
    lengths = np.add.reduceat(filled, starts, dtype=np.int64) if len(starts) else starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[filled])])
    return np.searchsorted(ends - ends[0], starts, side="right") - 1, words.dictionary_encode()


def _hashes(words: pa.Array, bits: int, key: str = CODE_KEY) -> np.ndarray:
    found = pd.util.hash_array(words.to_numpy(zero_copy_only=False), hash_key=key, categorize=False)
    return (found >> np.uint64(64 - bits)).astype(np.int64)


def _rows(texts: pa.Array, codes: dict[bytes, int], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, words = _words(texts)
    vocabulary = words.dictionary
    code = _hashes(vocabulary, bits)
    for word in codes:
        place = pc.index(vocabulary, pa.scalar(word, vocabulary.type)).as_py()
        if place >= 0:
            code[place] = codes[word]
    width = max(len(vocabulary), 1)
    entries, counts = np.unique(row * width + words.indices.to_numpy(), return_counts=True)
    row, place = np.divmod(entries, width)
    offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    return offsets.astype(np.int32), code[place], counts.astype(np.int32)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
