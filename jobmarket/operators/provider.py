"""What the search provider sends: every field of the raw responses, read by silver or not."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.sources.responses import distinct_responses, parse_envelopes, successful


class _Object(list):
    """The (name, value) pairs of a JSON object; a repeated name keeps all its values."""


def _no_number(_: str) -> float:
    """Numbers only count, so they aren't converted."""
    return 0.0


def json_fields(body: str) -> Counter[tuple[str, str]]:
    """How often each (path, JSON type) occurs in the text of a JSON object."""
    found: Counter[tuple[str, str]] = Counter()
    left = list(json.loads(body, object_pairs_hook=_Object, parse_int=_no_number, parse_float=_no_number, strict=False))
    while left:
        path, value = left.pop()
        if isinstance(value, _Object):
            kind = "object"
            left += [(f"{path}.{name}", v) for name, v in value]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path}[]", v) for v in value]
        else:
            kind = {str: "string", float: "number", bool: "boolean"}.get(type(value), "null")
        found[path, kind] += 1
    return found


def raw_field_profile(responses: DataFrame) -> DataFrame:
    """Per field path and JSON type: occurrences, responses that have it, and the first and last batch with it.

    Counts successful responses whose body is one JSON object, logged copies
    once.  A path joins field names by dots; ``[]`` stands for the elements of
    an array.  Bodies are counted where they lie, so only a row per field and
    fetch batch is shuffled.
    """
    bodies = parse_envelopes(distinct_responses(successful(responses))).where("parsed").select("batch_id", "body")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences: Counter[tuple[str, str, str]] = Counter()
            responses: Counter[tuple[str, str, str]] = Counter()
            for batch_id, body in zip(batch.column("batch_id").to_pylist(), batch.column("body"), strict=True):
                fields = {(batch_id, *field): n for field, n in json_fields(body.as_py()).items()}
                occurrences.update(fields)
                responses.update(fields.keys())
            rows = [(*field, n, responses[field]) for field, n in occurrences.items()]
            columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate([pa.string()] * 3 + [pa.int64()] * 2)]
            yield pa.RecordBatch.from_arrays(columns, names=["batch_id", "path", "json_type", "occurrences", "responses"])

    counted = bodies.mapInArrow(count, "batch_id string, path string, json_type string, occurrences bigint, responses bigint")
    return counted.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("responses").alias("responses"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")
    )
