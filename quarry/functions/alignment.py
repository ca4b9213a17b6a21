"""Which lines change between two versions of a text."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

CHANGES_TYPE = StructType().add("removed", ArrayType(IntegerType())).add("added", ArrayType(IntegerType()))


def changed_places(old: Sequence[str], new: Sequence[str]) -> tuple[list[int], list[int]]:
    """Places of the removed lines in ``old`` and of the added ones in ``new``.

    All other lines are a longest common series of both. Equal lines at either end are set aside; for the rest,
    one whole number per new line holds the lengths of all common series up to it, a bit per old line.
    """
    start, n, m = 0, len(old), len(new)
    while start < min(n, m) and old[start] == new[start]:
        start += 1
    while min(n, m) > start and old[n - 1] == new[m - 1]:
        n, m = n - 1, m - 1
    places: dict[str, int] = {}
    for i in range(start, n):
        places[old[i]] = places.get(old[i], 0) | 1 << (i - start)
    width = n - start
    rows, row = [], (1 << width) - 1  # a cleared bit: the longest common series grows at this old line
    for j in range(start, m):
        rows.append(row)
        found = row & places.get(new[j], 0)
        row = (row + found | row - found) & (1 << width) - 1
    removed, added = [], []
    i = width - 1
    for j in range(m - start - 1, -1, -1):
        # The new line is needed if, without it, the series up to old line i is shorter.
        mask = (1 << i + 1) - 1
        if i < 0 or (~rows[j] & mask).bit_count() == (~row & mask).bit_count():
            added.append(start + j)
        else:
            while row >> i & 1:
                removed.append(start + i)
                i -= 1
            i -= 1
        row = rows[j]
    removed += range(start + i, start - 1, -1)
    return removed[::-1], added[::-1]


@F.pandas_udf(CHANGES_TYPE)
def changed_lines(old: pd.Series, new: pd.Series) -> pd.DataFrame:
    """``removed`` and ``added``, the 0-based places of the lines that change between two arrays of lines."""
    return pd.DataFrame([changed_places(list(a), list(b)) for a, b in zip(old, new)], columns=["removed", "added"])
