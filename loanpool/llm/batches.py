"""Run a Python function over whole text columns, one bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows handed to the function at once. Texts are never cut; a slice only bounds
# how many of them a task holds in Python at the same time.
SLICE_ROWS = 500


def map_slices(frame: DataFrame, function: Callable[[dict[str, list]], dict[str, list]],
               schema: str | T.StructType, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``function`` to slices of ``frame``: a dict of column lists in, a dict of column lists out.

    ``function`` runs inside tasks and may return any number of rows. A lost
    executor only costs the tasks it was running: nothing is kept between slices
    but caches that can be rebuilt.
    """
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                out = function(batch.slice(start, slice_rows).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return frame.mapInArrow(run, struct)
