"""Amenity flags: which of eight keywords hold true for a business."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.functions.features import attribute

# Flag label and the attribute it reads, in output order.  Parking reads its
# first leaf only.
AMENITY_FLAGS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("good for dancing", ("Good For Dancing",)),
    ("parking", ("Parking", "garage")),
    ("dinner", ("Good For", "dinner")),
    ("lunch", ("Good For", "lunch")),
    ("breakfast", ("Good For", "breakfast")),
    ("brunch", ("Good For", "brunch")),
    ("outdoor seating", ("Outdoor Seating",)),
    ("has tv", ("Has TV",)),
)

RECOMMEND_LABEL = "Recommend!"


def true_flags(root: str = "attributes", flags=AMENITY_FLAGS) -> Column:
    """array<string> of the labels whose attribute is true, in flag order."""
    parts = [F.when(attribute(path, root), F.lit(label)) for label, path in flags]
    return F.array_compact(F.array(*parts))
