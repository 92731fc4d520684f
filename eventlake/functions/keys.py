"""Event key expressions.

The clean layer identifies an event by ``event_id`` and falls back to the
alternative ``id`` only when ``event_id`` is null.  Keys are compared exactly:
no trimming, case folding or Unicode normalisation, and the empty string is a
key in its own right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The all-zero UUID that some producers send when they have no real key.
SENTINEL_KEY = "00000000-0000-0000-0000-000000000000"


def resolve_key(primary: str | Column = "event_id", fallback: str | Column = "id") -> Column:
    """``primary`` when not null, else ``fallback``; both cast to string.

    Casting first keeps the key type stable when a producer sends numbers, and
    avoids ANSI-mode failures when one candidate is numeric.
    """
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(p.cast("string"), f.cast("string"))


def key_format(key: Column) -> Column:
    """Classify the shape of a key; the first matching class wins."""
    uuid_lower = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    uuid_any = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
    return (F.when(key.isNull(), F.lit("missing"))
            .when(key == "", F.lit("empty"))
            .when(key == SENTINEL_KEY, F.lit("sentinel"))
            .when(key.rlike(r"^\s") | key.rlike(r"\s$"), F.lit("padded"))
            .when(key.rlike(uuid_lower), F.lit("uuid_lower"))
            .when(key.rlike(uuid_any) & key.rlike("[A-F]"), F.lit("uuid_upper"))
            .when(key.rlike(r"^[0-9]+$"), F.lit("numeric"))
            .otherwise(F.lit("other")))


def source_file(df_columns: list[str], metadata_col: str = "_metadata") -> Column:
    """The landing file path from a stored lineage struct, or a typed null.

    A stored ``_metadata`` column shadows the hidden file-source column, so a
    table that never stored it must not fall back to the hidden one (that
    would name the table's own storage file instead of the landing file).
    """
    if metadata_col in df_columns:
        return F.col(metadata_col).getField("file_path")
    return F.lit(None).cast("string")
