"""Adding values computed from whole texts with numpy to the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelens.llm.words import in_parts


def annotated(
    docs: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], fields: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """``doc``, a struct of the columns of ``docs`` (or those of ``keep``), and the ``fields`` computed from its ``text``.

    The struct keeps the input's column names apart from the new ones. Rows stay in their partitions; a few megabytes of text are worked on at a time.
    """
    kept = list(docs.columns if keep is None else keep)
    schema = StructType().add("doc", docs.select(*kept).schema)
    for field in StructType.fromDDL(fields):
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, lambda b: b.column(0).field("text")):
            doc = batch.column(0)
            part = pa.StructArray.from_arrays([doc.field(c) for c in kept], names=kept)
            yield pa.record_batch([part, *compute(doc.field("text"))], names=schema.names)

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")).mapInArrow(run, schema)
