"""Scheduling slots and the rules that turn a length in minutes into a slot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six booking slots of the current model, in minutes, ascending.
SLOTS = (15, 30, 45, 60, 90, 105)

# Older label: upper edges (inclusive) and the slot each edge range maps to;
# lengths above the last edge get the last label.
V1_EDGES = (22, 37, 52, 67, 82, 97)
V1_LABELS = (15, 30, 45, 60, 75, 90, 105)

# Long-visit slots used by the long-case under-estimation check; lengths are
# binned by rounding up to 15, 30, 45, 60, 75, anything longer being 90.
LONG_CASE_STEPS = (15, 30, 45, 60, 75)
LONG_CASE_TOP = 90
LONG_CASE_SLOTS = (60, 75, 90)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_ceiling(c, slots=SLOTS) -> Column:
    """Smallest slot >= value, capped at the largest; null stays null."""
    value = _col(c)
    expr = F.lit(slots[-1])
    for slot in reversed(slots[:-1]):
        expr = F.when(value <= F.lit(slot), F.lit(slot)).otherwise(expr)
    return F.when(value.isNotNull(), expr).cast("int")


def slot_by_edges(c, edges=V1_EDGES, labels=V1_LABELS) -> Column:
    """Label of the first inclusive upper edge that holds the value."""
    value = _col(c)
    expr = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels))):
        expr = F.when(value <= F.lit(edge), F.lit(label)).otherwise(expr)
    return F.when(value.isNotNull(), expr).cast("int")


def long_case_slot(c) -> Column:
    return slot_by_edges(c, LONG_CASE_STEPS, LONG_CASE_STEPS + (LONG_CASE_TOP,))


def slot_index(c, slots=SLOTS) -> Column:
    """0-based position of the slot in the class list, null when absent."""
    positions = F.array_position(F.array(*[F.lit(s) for s in slots]), _col(c))
    return F.when(positions > 0, positions - 1).cast("int")


def slot_decode(index, slots=SLOTS) -> Column:
    """The slot at a 0-based index, or the index itself when there is none."""
    idx = _col(index)
    arr = F.array(*[F.lit(s) for s in slots])
    return F.coalesce(F.try_element_at(arr, idx + 1), idx).cast("int")
