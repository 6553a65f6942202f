"""Column expressions shared by the drift and accuracy metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floored(c: Column, floor: float) -> Column:
    return F.greatest(c, F.lit(floor))


def psi_term(current: Column, reference: Column, floor: float) -> Column:
    """One bin's share of the population stability index."""
    c = floored(current, floor)
    r = floored(reference, floor)
    return (c - r) * F.log(c / r)


def kl_term(current: Column, reference: Column, floor: float) -> Column:
    """One bin's share of KL(current || reference)."""
    c = floored(current, floor)
    r = floored(reference, floor)
    return c * F.log(c / r)


def inner_edge_bin(edges: Column, value: Column) -> Column:
    """Bin of a value: the number of inner edges e_1..e_{n-1} that are <= value.

    Values below the first edge land in bin 0 and above the last in the last bin.
    Comparing against the stored edges keeps bins identical to the reference
    profile; arithmetic bucketing can disagree on values at an edge.
    """
    inner = F.slice(edges, 2, F.size(edges) - 2)
    return F.size(F.filter(inner, lambda e: e <= value)).cast("int")


def edge_count(edges: list[float], value: Column) -> Column:
    """How many of the ascending edges are <= value, found by halving; the same as `inner_edge_bin` where the edges are known."""

    def within(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value >= F.lit(edges[middle]), within(middle + 1, high)).otherwise(within(low, middle))

    return within(0, len(edges))


def sample_variance(n: Column, total: Column, total_sq: Column) -> Column:
    """Sample variance from a count, a sum and a sum of squares of centred values."""
    return F.when(n >= 2, (total_sq - total * total / n) / (n - 1))
