"""A bitmap of hashed join keys, used as a prefilter when the key table is too large to broadcast.

There are no false negatives, so a row whose bit is unset can be ruled out without a shuffle. A set
bit may be a false positive, so those rows still need an exact join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caseledger.functions.sql import let, quoted
from caseledger.operators.frames import aggregate
from caseledger.workspace import materialize

# Spark builds bitmaps in pages of this many bits. The total size is capped at 64 MB.
PAGE_BITS = 1 << 15
MAX_PAGES = 1 << 14
MAX_BITS = PAGE_BITS * MAX_PAGES

# Gives a false positive rate of about 3% until the bitmap reaches its size cap.
BITS_PER_KEY = 32


class KeyBitmap:
    """Bitmap that sets one bit per row of ``keys``, sized for about ``n_keys`` rows.

    All columns of ``keys`` together form the join key.
    """

    def __init__(self, keys: DataFrame, n_keys: int) -> None:
        n_pages = min(math.ceil(max(n_keys, 1) * BITS_PER_KEY / PAGE_BITS), MAX_PAGES)
        # Equal numbers of different types hash differently, so cast both sides to the key types.
        key = ", ".join(
            f"try_cast(keyed.{quoted(name)} AS {dtype})" for name, dtype in keys.dtypes
        )
        self._page = f"pmod(shiftright(xxhash64({key}), 32), {n_pages})"
        self._bit = f"pmod(xxhash64({key}), {PAGE_BITS})"
        pages = aggregate(
            keys.alias("keyed"),
            [f"{self._page} AS page"],
            bits=f"bitmap_construct_agg({self._bit})",
        )
        self._pages = materialize(pages)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives, without a shuffle."""
        return self._screen(df, "semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows that cannot match any key (the complement of ``possible``)."""
        return self._screen(df, "anti")

    def _screen(self, df: DataFrame, how: str) -> DataFrame:
        byte = "int(conv(hex(substr(bitmap.bits, shiftright(_bit, 3) + 1, 1)), 16, 10))"
        is_set = let(f"bit_get({byte}, _bit & 7) = 1", _bit=f"int({self._bit})")
        condition = expr(f"{self._page} = bitmap.page AND {is_set}")
        pages = self._pages.hint("broadcast").alias("bitmap")
        return df.alias("keyed").join(pages, condition, how)
