"""Ids in a short form for shuffles.

Most ids are 32 hexadecimal digits, which a shuffle's compression leaves as
they are. As bytes they take half the room. Packed ids are equal exactly when
the ids are, so they can be joined and grouped; all other text keeps working.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("order_id", "product_id", "seller_id", "customer_id", "customer_unique_id")

_DIGITS = 32
# Follows any other text, so that its bytes are always more than those of packed digits.
_FILL = bytes(_DIGITS // 2 + 1)


def pack_id(c: Column | str) -> Column:
    """An id as bytes: 16 for 32 lower-case hexadecimal digits, otherwise its text and a filling."""
    c = F.col(c) if isinstance(c, str) else c
    # `unhex` gives NULL for other text.
    digits = F.when((F.length(c) == _DIGITS) & (F.lower(c) == c), F.unhex(c))
    return F.coalesce(digits, F.concat(c.cast("binary"), F.lit(_FILL)))


def unpack_id(c: Column | str) -> Column:
    """The id that :func:`pack_id` turned into these bytes."""
    c = F.col(c) if isinstance(c, str) else c
    size = F.octet_length(c)
    return F.when(size == _DIGITS // 2, F.lower(F.hex(c))).otherwise(
        F.substring(c, F.lit(1), size - len(_FILL)).cast("string"))


def pack_ids(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """``df`` with its id columns packed, all but those named in ``but``."""
    return df.withColumns({c: pack_id(c) for c, kind in df.dtypes if c in ID_COLUMNS and c not in but and kind == "string"})


def unpack_ids(df: DataFrame) -> DataFrame:
    """``df`` with its packed id columns as text again."""
    return df.withColumns({c: unpack_id(c) for c, kind in df.dtypes if c in ID_COLUMNS and kind == "binary"})
