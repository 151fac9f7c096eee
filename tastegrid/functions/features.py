"""The 78-slot binary item feature vector.

Each attribute contributes one slot (a boolean, set only when true) or one
slot per level (a categorical, one-hot; values outside the levels and nulls
give zeros).  Fields are addressed by name, so a new field in the data never
shifts the layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.sources.raw import NESTED_ATTRIBUTES


@dataclass(frozen=True)
class Feature:
    """One attribute field: a path below ``attributes`` and its levels.

    ``levels`` is None for a boolean field (one slot).
    """

    path: tuple[str, ...]
    levels: tuple | None = None

    @property
    def name(self) -> str:
        return ".".join(self.path)

    @property
    def width(self) -> int:
        return 1 if self.levels is None else len(self.levels)


def _b(name: str) -> Feature:
    return Feature((name,))


def _c(name: str, *levels) -> Feature:
    return Feature((name,), tuple(levels))


# Slot layout in order (slot numbers from 0).  Categorical levels are listed in
# slot order; a level missing here (Alcohol none, Smoking no, Wi-Fi no) encodes
# as all zeros.
FEATURES: tuple[Feature, ...] = (
    _b("Accepts Credit Cards"),                                  # 0
    _b("Accepts Insurance"),                                     # 1
    _c("Ages Allowed", "18plus", "21plus", "allages"),           # 2-4
    _c("Alcohol", "beer_and_wine", "full_bar"),                  # 5-6
    _c("Attire", "casual", "formal", "dressy"),                  # 7-9
    _b("BYOB"),                                                  # 10
    _c("BYOB/Corkage", "no", "yes_free", "yes_corkage"),         # 11-13
    _b("By Appointment Only"),                                   # 14
    _b("Caters"),
    _b("Coat Check"),
    _b("Corkage"),
    _b("Delivery"),
    _b("Dogs Allowed"),
    _b("Drive-Thru"),
    _b("Good For Dancing"),
    _b("Good For Groups"),
    _b("Good for Kids"),
    _b("Happy Hour"),
    _b("Has TV"),                                                # 25
    _c("Noise Level", "very_loud", "loud", "quiet", "average"),  # 26-29
    _b("Open 24 Hours"),                                         # 30
    _b("Order at Counter"),
    _b("Outdoor Seating"),                                       # 32
    _c("Price Range", 1, 2, 3, 4),                               # 33-36
    _c("Smoking", "outdoor", "yes"),                             # 37-38
    _b("Take-out"),                                              # 39
    _b("Takes Reservations"),
    _b("Waiter Service"),
    _b("Wheelchair Accessible"),                                 # 42
    _c("Wi-Fi", "free", "paid"),                                 # 43-44
) + tuple(Feature((group, leaf)) for group, leaves in NESTED_ATTRIBUTES.items()
          for leaf in leaves)                                    # 45-77

N_SLOTS = sum(f.width for f in FEATURES)

# The eight categorical fields and every level they may take (the levels that
# encode as zeros included).  Used to validate data before encoding.
CATEGORICAL_LEVELS: dict[str, tuple] = {
    "Ages Allowed": ("18plus", "21plus", "allages"),
    "Alcohol": ("beer_and_wine", "full_bar", "none"),
    "Attire": ("casual", "formal", "dressy"),
    "BYOB/Corkage": ("no", "yes_free", "yes_corkage"),
    "Noise Level": ("very_loud", "loud", "quiet", "average"),
    "Price Range": (1, 2, 3, 4),
    "Smoking": ("outdoor", "yes", "no"),
    "Wi-Fi": ("free", "paid", "no"),
}


def attribute(path: tuple[str, ...], root: str = "attributes") -> Column:
    """A (possibly nested) attribute field; null when any parent is null."""
    c = F.col(root)
    for part in path:
        c = c.getField(part)
    return c


def slot_labels() -> list[str]:
    labels = []
    for f in FEATURES:
        if f.levels is None:
            labels.append(f.name)
        else:
            labels.extend(f"{f.name}={lvl}" for lvl in f.levels)
    return labels


def encode_value(feature: Feature, value: Column) -> list[Column]:
    """Slot expressions (int 0/1) for one field's value."""
    if feature.levels is None:
        return [F.when(value, F.lit(1)).otherwise(F.lit(0))]
    return [F.when(value == F.lit(level), F.lit(1)).otherwise(F.lit(0)) for level in feature.levels]


def encode_feature(feature: Feature, root: str = "attributes") -> list[Column]:
    """Slot expressions (int 0/1) for one field of an attributes struct."""
    return encode_value(feature, attribute(feature.path, root))


def item_vector(root: str = "attributes") -> Column:
    """The 78-slot array<int> vector of a business's attributes struct."""
    slots = [s for f in FEATURES for s in encode_feature(f, root)]
    return F.array(*slots)


def flat_item_vector() -> Column:
    """The same vector from flattened attributes, one column per field."""
    return F.array(*[s for f in FEATURES for s in encode_value(f, F.col(f"`{f.name}`"))])
