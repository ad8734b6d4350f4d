"""Running a function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..session import ship_package


def with_text_columns(docs: DataFrame, make: Callable[..., Sequence[Sequence]],
                      fields: str, text: str = "text",
                      keep: Sequence[str] | None = None, beside: str | None = None) -> DataFrame:
    """``docs`` with columns computed from the whole texts of one column.

    ``make`` gets the texts of a batch (NULL as an empty text) and returns one
    list per column of ``fields``, a DDL string.  ``keep`` names the columns of
    ``docs`` to return, all by default; a column of ``docs`` that has the name
    of a new one gives way to it.  ``beside`` names a column whose values
    ``make`` gets as a second list.
    """
    ship_package(docs.sparkSession)
    new = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    read = [text] if beside is None else [text, beside]
    source = docs.select(*kept, *(docs[c].alias(f"_read_{i}") for i, c in enumerate(read)))
    schema = StructType([*(docs.schema[c] for c in kept), *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new).types
        for whole in batches:
            for at in range(0, whole.num_rows, 500):  # few texts at once as Python objects
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column(len(kept)).to_pylist()]
                more = [c.to_pylist() for c in batch.columns[len(kept) + 1:]]
                made = [pa.array(v, t) for v, t in zip(make(texts, *more), types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], schema.names)

    return source.mapInArrow(run, schema)
