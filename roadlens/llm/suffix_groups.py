"""Suffix arrays by doubling: suffixes grouped by their first symbols are regrouped by twice as many, until no two share a group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int] | np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in ascending order. The last symbol must be smaller than all others.

    With ``depth``, suffixes that agree in at least so many first symbols may stand in any order.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    group = np.unique(np.asarray(text), return_inverse=True)[1].astype(np.int64)
    order, known = np.argsort(group, kind="stable"), 1
    while known < (depth or n) and group.max() < n - 1:
        # A suffix's next symbols are the first ones of the suffix that starts behind those known.
        both = group * (n + 1)
        both[:-known] += group[known:] + 1
        order = np.argsort(both)
        group[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
        known *= 2
    return order
