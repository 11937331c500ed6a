"""Small lookup tables inlined as expressions, so they need no join and work inside array lambdas."""

import json
import zlib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYS_PER_BUCKET = 4


def name_at_index(names: Sequence[str], index: Column) -> Column:
    """Look up a name by zero-based index, so that callers can shuffle a small integer instead of the string."""
    return F.get(F.from_json(F.lit(json.dumps(list(names))), "array<string>"), index)


class InlineMap:
    """A constant mapping from string keys to values of one SQL type.

    Spark map lookups are linear scans, so the entries are hashed into an array of small maps. The array
    is passed as a single JSON literal, which the optimizer constant-folds.
    """

    def __init__(self, entries: Mapping[str, Any], value_type: str):
        buckets: list[dict[str, Any]] = [
            {} for _ in range(len(entries) // KEYS_PER_BUCKET + 1)
        ]
        for key, value in entries.items():
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
        self._bucket_count = len(buckets)
        self._json = json.dumps(buckets)
        self._type = f"array<map<string, {value_type}>>"

    def get(self, key: Column) -> Column:
        """Return the value for ``key``, or null if the key is unknown or null."""
        buckets = F.from_json(F.lit(self._json), self._type)
        bucket = (F.crc32(key.cast("binary")) % self._bucket_count).cast("int")
        return F.try_element_at(F.get(buckets, bucket), key)

    def get_sql(self, key: str) -> str:
        """Return the SQL equivalent of :meth:`get`, where ``key`` is a SQL expression."""
        # JSON-escape quotes and dollar signs so they cannot end the literal or trigger SQL variable substitution.
        escaped = self._json.replace("'", r"\u0027").replace("$", r"\u0024")
        bucket = f"CAST(crc32(CAST({key} AS BINARY)) % {self._bucket_count} AS INT)"
        return f"try_element_at(get(from_json(r'{escaped}', '{self._type}'), {bucket}), {key})"
