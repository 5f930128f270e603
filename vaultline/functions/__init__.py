"""Column-level building blocks: text form, hash keys and hashdiffs."""

from vaultline.functions.keys import (
    hash_columns,
    hashdiff,
    integer_key,
    joined_key_text,
    natural_key,
    sort_payload_names,
    surrogate_key,
    zero_key,
)
from vaultline.functions.text import to_text

__all__ = [
    "hash_columns",
    "hashdiff",
    "integer_key",
    "joined_key_text",
    "natural_key",
    "sort_payload_names",
    "surrogate_key",
    "to_text",
    "zero_key",
]
