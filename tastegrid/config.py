"""Study-area geometry and the default parameters of the recommender."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """Coarse city box; every edge is inclusive."""

    lat_min: float = 35.0
    lat_max: float = 37.0
    lon_min: float = -116.0
    lon_max: float = -114.0


@dataclass(frozen=True)
class Grid:
    """A rows x cols grid anchored at its south-west corner.

    A point's row is floor((lat - lat0) / lat_step) and its column
    floor((lon - lon0) / lon_step); the cell number is row * cols + column.
    """

    lat0: float = 36.0
    lat_step: float = 0.0304168
    lon0: float = -115.34807
    lon_step: float = 0.034807
    rows: int = 10
    cols: int = 10

    @property
    def n_cells(self) -> int:
        return self.rows * self.cols


CITY_BOX = BoundingBox()
CITY_GRID = Grid()

# Category tag that marks a restaurant (exact, case-sensitive match).
RESTAURANT_CATEGORY = "Restaurants"

# Recommender defaults: a like is a rating above LIKE_ABOVE stars; users need
# more than MORE_THAN in-area likes; the crowding penalty uses posts at HOUR
# (UTC) divided by DIVISOR; lists keep the TOP_K best items.
LIKE_ABOVE = 3
MORE_THAN = 50
HOUR = 18
DIVISOR = 100
TOP_K = 200

# Holdout split: a like is a test row when the hash bucket equals TEST_BUCKET.
SPLIT_SALT = "1"
SPLIT_BUCKETS = 10
TEST_BUCKET = 9

# Size bounds for the small side of a join.  Above them the join shuffles
# both sides instead of broadcasting one.
BROADCAST_KEY_ROWS = 2_000_000
BROADCAST_VECTOR_ROWS = 250_000

# Block sizes for all-pairs scoring: a task scores at most this many users
# against this many items.
USERS_PER_BLOCK = 8192
ITEMS_PER_BLOCK = 16384
# Result rows that one scoring task makes.
ROWS_PER_BLOCK = 2_000_000
