"""Run a Python function over one column of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

#: Rows handed to the function at once; keeps a task's working set small when texts are long.
SLICE_ROWS = 256


#: Bytes that a worker's cache of word results takes by default, with what Python adds to each entry.
CACHE_BYTES = 24_000_000
_ENTRY_BYTES = 200


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE_ROWS``."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


class WordCache(dict):
    """Results by word.  It is emptied before it takes more than ``most`` bytes, however long the words are."""

    def __init__(self, most: int = CACHE_BYTES):
        super().__init__()
        self.most, self.held = most, 0

    def keep(self, word, result, size: int = 0):
        """Remember and return the result of a word; ``size`` is what the result takes."""
        self.held += len(word) + size + _ENTRY_BYTES
        if self.held > self.most:
            self.clear()
            self.held = len(word) + size + _ENTRY_BYTES
        self[word] = result
        return result


def map_column(
    df: DataFrame,
    column: str,
    setup: Callable[[], Callable[[list], Sequence[Sequence]]],
    results: str,
    keep: Sequence[str],
    arrow: bool = False,
) -> DataFrame:
    """The columns ``keep`` of every row of ``df``, followed by computed ones.

    ``setup`` runs once per task and returns a function from a list of the
    column's values to one sequence per result column.  ``results`` is the DDL
    of the result columns.  A kept column with the name of a result column is
    replaced by it.  With ``arrow`` the function gets an Arrow array instead of
    a list.
    """
    computed = T.StructType.fromDDL(results)
    kept = [name for name in dict.fromkeys(keep) if name not in computed.names]
    types = [to_arrow_type(field.dataType) for field in computed]
    names = [*kept, *computed.names]

    def run(batches):
        function = setup()
        for part in slices(batches):
            given = part.column(column)
            values = function(given if arrow else given.to_pylist())
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *arrays], names=names)

    schema = T.StructType([*(df.schema[name] for name in kept), *computed.fields])
    return df.select(*dict.fromkeys([*kept, column])).mapInArrow(run, schema)


def accepted_by(column: str, setup: Callable[[], Callable[[list], list[bool]]]) -> Column:
    """A condition on one column, decided in Python.

    Only that column goes to Python and only the answers come back; Spark keeps
    the rest of each row.  ``setup`` runs once per task and returns a function
    from a list of values to one answer each.
    """

    @arrow_udf("boolean")
    def decide(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = setup()
        for array in arrays:
            answers = [a for start in range(0, len(array), SLICE_ROWS) for a in function(array.slice(start, SLICE_ROWS).to_pylist())]
            yield pa.array(answers, pa.bool_())

    return decide(F.col(column))
