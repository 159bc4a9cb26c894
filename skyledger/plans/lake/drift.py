"""Profile the raw documents to detect schema drift: fields that were added, were removed or changed type.

The loaders use a declared schema, so they silently ignore new fields and treat removed fields as missing.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.operators.joins import join_lookup
from skyledger.plans.lake.outlines import with_reject_reason
from skyledger.session import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]|[\w.+-]+')
_PATH_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "parent": pa.string(),
            "kind": pa.string(),
            "count": pa.int64(),
        }
    )
)


def schema_drift(files: DataFrame) -> DataFrame:
    """Return one row per ``dataset``, ``path`` and JSON type (``kind``) found at any depth in the readable ``files``.

    A path starts with ``$`` and appends ``[]`` for each array and ``.key`` for each field. Within a key, ``.``, ``[``
    and backslash are backslash-escaped. Duplicate keys use the last value. Each row has the number of ``occurrences``
    and ``files``, the first and last fetch times and, for a field, the number of objects it is ``absent`` from.
    """

    @F.arrow_udf(from_arrow_type(_PATH_COUNTS_TYPE))
    def count_paths_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [list(_count_paths(_decode(body.as_py()))) for body in bodies],
            _PATH_COUNTS_TYPE,
        )

    counts = (
        with_reject_reason(files)
        .where("reason IS NULL")
        .select("dataset", "fetched_at", F.inline(count_paths_udf("body")))
    )
    totals = counts.groupBy("dataset", "path", "parent", "kind").agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("files"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    totals = materialize(totals, "json-paths")
    parents = totals.where("kind = 'object'").selectExpr(
        "dataset", "path AS parent", "occurrences AS objects"
    )
    absent_count = (
        "objects - sum(occurrences) OVER (PARTITION BY dataset, path) AS absent"
    )
    return join_lookup(totals, parents, ["dataset", "parent"], "path").selectExpr(
        "* EXCEPT (parent, objects)", absent_count
    )


def _count_paths(document: object) -> Iterator[tuple[bytes, bytes | None, str, int]]:
    """Yield ``(path, parent path, JSON type, count)``, aggregating values by path. Only fields have a parent path."""
    pending = [(b"$", None, [document])]
    while pending:
        path, parent, values = pending.pop()
        yield from (
            (path, parent, _JSON_TYPE_NAMES[value_type], count)
            for value_type, count in Counter(map(type, values)).items()
        )
        elements, values_by_key = [], defaultdict(list)
        for value in values:
            if isinstance(value, list):
                elements += value
            elif isinstance(value, dict):
                for key, field_value in value.items():
                    values_by_key[key].append(field_value)
        if elements:
            pending.append((path + b"[]", None, elements))
        for key, field_values in values_by_key.items():
            pending.append(
                (
                    path
                    + b"."
                    + re.sub(r"[.[\\]", r"\\\g<0>", key).encode(errors="replace"),
                    path,
                    field_values,
                )
            )


def _decode(text: str) -> object:
    """Decode well-formed JSON with all numbers as floats. Falls back to an iterative parser on ``RecursionError``."""
    try:
        return json.loads(text, parse_int=float)
    except RecursionError:
        stack = [[]]
        for token in _TOKEN.findall(text):
            if token in ("[", "{"):
                stack.append([])
            elif token in ("]", "}"):
                items = stack.pop()
                stack[-1].append(
                    items if token == "]" else dict(zip(items[::2], items[1::2]))
                )
            else:
                stack[-1].append(_decode(token))
        return stack[0][0]
