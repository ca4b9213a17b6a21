"""Changed lines of two versions against the longest common series by plain dynamic programming."""

import random

from quarry.functions.alignment import changed_places


def longest_common(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
    return rows[-1][-1]


def test_kept_lines_are_a_longest_common_series():
    draw = random.Random(1)
    for _ in range(3000):
        old, new = (draw.choices("abcd", k=draw.randrange(12)) for _ in range(2))
        removed, added = changed_places(old, new)
        kept = [line for i, line in enumerate(old) if i not in removed]
        assert kept == [line for i, line in enumerate(new) if i not in added]
        assert len(kept) == longest_common(old, new)


def test_long_versions():
    old = [str(i) for i in range(20_000)]
    new = [*old[:5], "x", *old[9:15_000], *old[15_001:], "y"]
    assert changed_places(old, new) == ([5, 6, 7, 8, 15_000], [5, 19_996])
