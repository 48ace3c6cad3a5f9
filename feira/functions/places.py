"""Address normalization and geospatial expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions import sql_in, quoted

# Brazil's five regions and their states, keyed by the region names published in the warehouse.
REGIONS = {
    "Sudeste": ("SP", "RJ", "MG", "ES"),
    "Sur": ("PR", "SC", "RS"),
    "Nordeste": ("BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA"),
    "Centro-Oeste": ("GO", "MT", "MS", "DF"),
    "Norte": ("AM", "RR", "AP", "PA", "TO", "RO", "AC"),
}
UNKNOWN_REGION = "Desconocido"

# Every character with the Unicode White_Space property. Spark's ``trim`` only strips spaces.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

COORDINATE_SCALE = 8
COORDINATE_TYPE = f"decimal(11,{COORDINATE_SCALE})"
COORDINATE_PATTERN = r"\A-?\d+(\.\d+)?\z"
ZIP_LENGTH = 5
EARTH_RADIUS_KM = 6371


def normal_city(city: str) -> Column:
    """Lowercase and trim a city name, preserving accents and inner whitespace."""
    return F.expr(f"btrim(lower({city}), {quoted(WHITESPACE_CHARS)})")


def normal_state(state: str) -> Column:
    """Uppercase a state code. Whitespace is not trimmed, so a padded code matches no region."""
    return F.expr(f"upper({state})")


def region(state: str) -> Column:
    """Map a state code normalized by :func:`normal_state` to its region."""
    cases = (
        f"WHEN {sql_in(state, states)} THEN '{name}'"
        for name, states in REGIONS.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE '{UNKNOWN_REGION}' END")


def padded_zip(zip_prefix: str) -> Column:
    """Left-pad a zip prefix to restore leading zeros, without truncating longer values."""
    return F.expr(
        f"lpad({zip_prefix}, greatest({ZIP_LENGTH}, length({zip_prefix})), '0')"
    )


def parse_coordinate(text: str) -> Column:
    """Parse a plain decimal string, rounded to eight places; null if malformed or abs >= 1000."""
    is_decimal = f"{text} RLIKE {quoted(COORDINATE_PATTERN)}"
    return F.expr(
        f"CASE WHEN {is_decimal} THEN try_cast({text} AS {COORDINATE_TYPE}) END"
    )


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points in degrees; null if any input is null."""
    haversine = F.expr(
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
        f" * cos(radians({lat_a})) * cos(radians({lat_b}))"
    )
    # Clamp to 1: floating-point error can push antipodal points outside the domain of asin.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
