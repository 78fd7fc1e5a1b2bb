"""Where the test tables lie, and comparable forms of results."""

import os
from datetime import datetime, timezone


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def normalize(value):
    """Comparable form of one result cell (UTC-naive times, rounded floats)."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "item"):
        return normalize(value.item())
    return value


def canonical(rows) -> list:
    """Rows as sorted tuples of normalized cells (a multiset)."""
    out = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(type(v)), repr(v)) for v in r))
