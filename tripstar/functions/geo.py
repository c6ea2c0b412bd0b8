"""Great-circle distance and the geohash cell code, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in miles used for every great-circle distance.
EARTH_RADIUS_MILES = 3959.0

# The standard geohash base-32 alphabet, in symbol order 0..31.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_miles(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance between two points given in degrees."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    half_dlat = F.sin(F.radians(lat2 - lat1) / 2.0)
    half_dlon = F.sin(F.radians(lon2 - lon1) / 2.0)
    a = half_dlat * half_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_dlon * half_dlon
    a = F.least(a, F.lit(1.0))
    return F.lit(radius) * (2.0 * F.atan2(F.sqrt(a), F.sqrt(1.0 - a)))


def box_center(lo, hi) -> Column:
    return (_col(lo) + _col(hi)) / 2.0


def _bit_split(precision: int) -> tuple[int, int]:
    """(longitude bits, latitude bits); longitude takes the odd extra bit."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _cell_index(value: Column, offset: float, span: float, bits: int) -> Column:
    cap = (1 << bits) - 1
    raw = F.floor((value + offset) / span * float(1 << bits))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(cap)).cast("long")


def _bit(v: Column, index: int) -> Column:
    return F.shiftright(v, index).bitwiseAND(F.lit(1))


def _owner(b: int, lon_bits: int, lat_bits: int) -> tuple[str, int]:
    """Which coordinate owns interleaved bit ``b`` (0 = top) and its bit index.

    Bits alternate longitude, latitude, longitude, ... from the top.
    """
    if b % 2 == 0:
        return "lon", lon_bits - 1 - b // 2
    return "lat", lat_bits - 1 - b // 2


def geohash(lat, lon, precision: int = 8) -> Column:
    """Standard geohash of a point; NULL when either coordinate is NULL or NaN.

    Each output bit reads one bit of the cell index, so the expression grows
    linearly with the precision. A coordinate of exactly 0 is an ordinary
    value; points outside the globe are clamped to its edge.
    """
    lat, lon = _col(lat), _col(lon)
    lon_bits, lat_bits = _bit_split(precision)
    cells = {"lon": _cell_index(lon, 180.0, 360.0, lon_bits), "lat": _cell_index(lat, 90.0, 180.0, lat_bits)}
    chars = []
    for k in range(precision):
        value = None
        for j in range(5):
            which, index = _owner(5 * k + j, lon_bits, lat_bits)
            term = F.shiftleft(_bit(cells[which], index), 4 - j)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), value + 1, F.lit(1)))
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    return F.when(~missing, F.concat(*chars))


def geohash_center(code, precision: int = 8) -> tuple[Column, Column]:
    """Centre (lat, lon) of a geohash cell; NULL for text that is not a code.

    Zone tokens such as ``loc_7``, empty text and NULL give NULL.
    """
    code = _col(code)
    lon_bits, lat_bits = _bit_split(precision)
    symbols = [(F.position(F.substr(code, F.lit(k + 1), F.lit(1)), F.lit(GEOHASH_ALPHABET)) - 1).cast("long")
               for k in range(precision)]
    acc = {"lon": F.lit(0).cast("long"), "lat": F.lit(0).cast("long")}
    for b in range(5 * precision):
        which, index = _owner(b, lon_bits, lat_bits)
        acc[which] = acc[which].bitwiseOR(F.shiftleft(_bit(symbols[b // 5], 4 - b % 5), index))
    valid = code.isNotNull() & code.rlike(f"^[{GEOHASH_ALPHABET}]{{{precision}}}$")
    lat = (acc["lat"].cast("double") + 0.5) * 180.0 / float(1 << lat_bits) - 90.0
    lon = (acc["lon"].cast("double") + 0.5) * 360.0 / float(1 << lon_bits) - 180.0
    return F.when(valid, lat), F.when(valid, lon)


def add_geohash(df: DataFrame, lat: str, lon: str, out: str, precision: int = 8) -> DataFrame:
    """Add the geohash of (lat, lon) as column ``out``."""
    return df.withColumn(out, geohash(lat, lon, precision))


def add_cell_center(df: DataFrame, code: str, out_lat: str, out_lon: str,
                    precision: int = 8) -> DataFrame:
    """Add the centre of the geohash cell named by column ``code``."""
    lat, lon = geohash_center(code, precision)
    return df.withColumn(out_lat, lat).withColumn(out_lon, lon)
