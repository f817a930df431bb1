"""Segment tree keys that turn point-in-interval joins into equi-joins.

Numbers are leaves of a binary tree in which node `n` has children `2n` and `2n + 1`. An interval
decomposes into a few disjoint nodes, and contains a point if and only if one is its ancestor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    flatten,
    lit,
    sequence,
    transform,
)

# Enough levels to cover the epoch day of any Spark timestamp.
_LEVELS = 28
_LEAF_OF_ZERO = 3 << (_LEVELS - 1)
_PAST_LAST_LEAF = 2 << _LEVELS


def _leaf(point: Column) -> Column:
    return point.cast("long") + _LEAF_OF_ZERO


def _levels() -> Column:
    return sequence(lit(0), lit(_LEVELS))


def _ancestor(leaf: Column, level: Column) -> Column:
    return call_function("shiftright", leaf, level)


def ancestor_nodes(point: Column) -> Column:
    """Return an array of all nodes that contain the point."""
    return transform(_levels(), lambda level: _ancestor(_leaf(point), level))


def covering_nodes(start: Column, end: Column) -> Column:
    """Return an array of the nodes that exactly cover [`start`, `end`); a null end is unbounded."""
    leaf_before = _leaf(start) - 1
    leaf_after = coalesce(_leaf(end), lit(_PAST_LAST_LEAF))

    def nodes_at_level(level: Column) -> Column:
        left = _ancestor(leaf_before, level)
        right = _ancestor(leaf_after, level)
        siblings = array(left.bitwiseXOR(1), right.bitwiseXOR(1))
        return F.filter(siblings, lambda node: (node > left) & (node < right))

    return flatten(transform(_levels(), nodes_at_level))
