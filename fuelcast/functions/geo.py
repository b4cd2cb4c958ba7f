"""Geohash encoding and great-circle distances."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

# The geohash base32 alphabet, ordered by value.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"

# A digit interleaves three bits of one axis (a) with two of the other (b) as a-b-a-b-a.
# Precompute a lookup table indexed by 4 * a + b to avoid interleaving bits at query time.
_DIGIT_BY_AXES = "".join(
    GEOHASH_DIGITS[(a & 4) << 2 | (b & 2) << 2 | (a & 2) << 1 | (b & 1) << 1 | a & 1]
    for a in range(8)
    for b in range(4)
)


@dataclass(frozen=True)
class Axis:
    """A coordinate axis from ``-limit`` to ``limit`` degrees, divided into ``2 ** bits`` equal cells."""

    limit: int
    bits: int

    @property
    def cells(self) -> int:
        return 2**self.bits

    @property
    def step(self) -> float:
        return 2 * self.limit / self.cells

    def index(self, degrees: str) -> Column:
        """Return the zero-based cell index. Boundaries belong to the lower cell; out-of-range values are clamped."""
        return F.expr(f"""CASE
                WHEN isnan({degrees}) THEN NULL
                WHEN {degrees} <= -{self.limit} THEN 0
                WHEN {degrees} >= {self.limit} THEN {self.cells - 1}
                ELSE int(ceil({degrees} / {self.step!r}D)) + {self.cells // 2 - 1}
            END""")

    def center(self, index: str) -> Column:
        """Return the coordinate of a cell's center."""
        return F.expr(f"({index} + 0.5D) * {self.step!r}D - {self.limit}")


@dataclass(frozen=True)
class Grid:
    """A geohash grid with a precision of ``length`` characters, indexed from the south-west corner."""

    length: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.length <= 12:
            raise ValueError(f"A geohash has 1 to 12 characters, not {self.length}.")

    @property
    def x(self) -> Axis:
        return Axis(180, (5 * self.length + 1) // 2)

    @property
    def y(self) -> Axis:
        return Axis(90, 5 * self.length // 2)

    def code(self, x: str, y: str) -> Column:
        """Encode cell indices as a geohash, or return null if either index is null."""
        remaining_bits = {x: self.x.bits, y: self.y.bits}
        digits = []
        for position in range(self.length):
            a, b = (y, x) if position % 2 else (x, y)
            remaining_bits[a] -= 3
            remaining_bits[b] -= 2
            index = f"(shiftright({a}, {remaining_bits[a]}) & 7) * 4 + (shiftright({b}, {remaining_bits[b]}) & 3)"
            digits.append(f"get(split('{_DIGIT_BY_AXES}', ''), {index})")
        return F.expr(f"concat({', '.join(digits)})")


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return F.expr(f"abs({latitude}) <= 90 AND abs({longitude}) <= 180")


def great_circle_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the haversine distance between two points, in metres."""
    haversine = f"""
        pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)
        + cos(radians({latitude_a})) * cos(radians({latitude_b}))
          * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"""
    # Rounding can push the haversine just above 1 for antipodal points. Unlike least(), nanvl() preserves nulls.
    return F.expr(f"2D * {EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)")
