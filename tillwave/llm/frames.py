"""Small DataFrame helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwave.session import new_work_dir

# One document in this many is kept out of every fit, to measure it on.
FOLDS = 4
HELD_OUT_FOLD = 2

# Texts are handled in slices of about this many characters, which bounds a Python
# worker's memory however long the texts of one Arrow batch are.
SLICE_CHARS = 1_000_000


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared work folder and read back, which cuts its lineage."""
    path = new_work_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for documents no model may learn from; a null id is never held out."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def packed(rows: DataFrame, name: str = "row") -> Column:
    """All columns of ``rows`` as one struct, so that added columns can clash with none."""
    return F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias(name)


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``limit`` characters, one text at least each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(rows: DataFrame, text: str, schema: str,
              function: Callable[[list[str]], dict[str, object]]) -> DataFrame:
    """Add columns computed in Python from ``text`` and drop ``text`` itself.

    ``function`` takes a list of texts (null as empty) and returns the new columns by
    name, in the order of ``schema``. The other columns pass through untouched.
    """
    kept = [c for c in rows.columns if c != text]
    target = rows.select(*kept).schema
    added = rows.sparkSession.createDataFrame([], schema).schema
    types = _arrow_types(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text)
            for start, end in _slices(column):
                texts = [t or "" for t in column.slice(start, end - start).to_pylist()]
                new = function(texts)
                part = batch.slice(start, end - start)
                arrays = [part.column(c) for c in kept]
                arrays += [pa.array(new[n], type=t) for n, t in types]
                yield pa.RecordBatch.from_arrays(arrays, names=kept + [n for n, _ in types])

    for field in added.fields:
        target = target.add(field)
    return rows.mapInArrow(run, target)


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    import pyarrow.compute as pc

    start = size = 0
    for i, length in enumerate(pc.binary_length(column).to_pylist()):
        size += length or 0
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(column):
        yield start, len(column)


def _arrow_types(schema) -> list[tuple[str, pa.DataType]]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [(f.name, to_arrow_type(f.dataType)) for f in schema.fields]
