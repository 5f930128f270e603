"""Collected rows in a comparable form."""


def rows_of(df):
    """Collected rows as hashable tuples (binary as bytes, nested values as tuples)."""
    def norm(v):
        if isinstance(v, bytearray):
            return bytes(v)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v
    return [tuple(norm(v) for v in r) for r in df.collect()]
