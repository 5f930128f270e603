"""The load clock.

Deletions are dated when a load notices them. Spark re-evaluates
``current_timestamp()`` on every action, so a load pins its clock once and
passes it to the loaders as a ``timestamp_ntz`` literal. Literals are built
from text because a Python ``datetime`` literal would carry the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive ``datetime``."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def wall_clock() -> Column:
    """The current UTC time, read once, as a ``timestamp_ntz`` literal; it never goes back for summer time."""
    return timestamp_literal(_dt.datetime.now(_dt.timezone.utc))
