"""Text form of a value before it is hashed.

Hash keys and hashdiffs are MD5 digests of text, so every input type needs
one stable rendering. Spark's own cast is used wherever it is unambiguous;
the exceptions below keep the digest independent of the session:

* binary values are rendered as lower-case hex (a cast would keep raw bytes),
* zoned timestamps are rendered as UTC wall-clock time,
* structs and arrays become compact JSON with NULL fields left out,
* maps become JSON with their entries sorted by key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_text(col: Column, dtype: T.DataType | None = None) -> Column:
    """Render ``col`` as text for hashing; ``dtype`` selects the type-specific form."""
    if dtype is None or isinstance(dtype, T.StringType):
        return col.cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(col))
    if isinstance(dtype, T.TimestampType):
        as_wall_clock = col.cast("timestamp_ntz")
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_wall_clock).cast("string")
    if isinstance(dtype, T.MapType):
        return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(col))))
    if isinstance(dtype, (T.StructType, T.ArrayType)):
        return F.to_json(col)
    return col.cast("string")
