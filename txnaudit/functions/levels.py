"""Days on which a series of numbers moves to another level.

This module is shipped to Python workers by value (it imports nothing from
the package), so executors need no installed copy of the library.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle

#: A stretch splits if its largest deviation exceeds this many standard deviations times the root of its length:
#: the 95% point of the Kolmogorov distribution.
CRITICAL = (136, 100)
#: Amounts have nine decimals.
UNIT = 10 ** 9


def change_points(values: list[int]) -> list[int]:
    """Where the series splits, as the numbers of the first value after each split.

    A stretch splits where the sum of its deviations from its mean is farthest from 0, if that is far enough, and its
    parts are tested again. All numbers are whole, so equal deviations are equal and the first one wins.
    """
    found, stretches = [], [(0, len(values))]
    while stretches:
        start, end = stretches.pop()
        part = values[start:end]
        n, total, squares = len(part), sum(part), sum(x * x for x in part)
        largest = at = running = 0
        for k, x in enumerate(part[:-1], 1):
            running += x
            deviation = abs(n * running - k * total)
            if deviation > largest:
                largest, at = deviation, k
        if (CRITICAL[1] * largest) ** 2 > CRITICAL[0] ** 2 * n * (n * squares - total * total):
            found.append(start + at)
            stretches += [(start, start + at), (start + at, end)]
    return sorted(found)


def level_changes(days: int):
    """For batches of (key, list of (day number, decimal amount)): each change with the mean of the parts around it.

    Days without an amount count as 0. Yields (key, day, mean_before, mean_after).
    """

    def whole(amount) -> int:
        top, bottom = amount.as_integer_ratio()
        return top * UNIT // bottom

    def run(batches):
        for batch in batches:
            out = []
            for key, amounts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                values = [0] * days
                for each in amounts:
                    values[each["day"]] = whole(each["amount"])
                edges = [0, *change_points(values), days]
                means = [sum(values[a:b]) / ((b - a) * UNIT) for a, b in zip(edges, edges[1:])]
                out += [(key, day, *pair) for day, pair in zip(edges[1:-1], zip(means, means[1:]))]
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int32(), pa.float64(), pa.float64()), strict=True)],
                names=["key", "day", "mean_before", "mean_after"])

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
