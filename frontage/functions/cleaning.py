"""Column expressions that normalize raw supplier values for comparisons and joins.

Unparseable input yields null and never fails the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACT_DIGITS = 11
COUNTY_DIGITS = 5
MICROS_PER_DAY = 86_400_000_000


def finite_sql(column: str) -> str:
    """Return SQL that replaces NaN and infinite doubles with null. Spark orders NaN above infinity."""
    return f"if(abs({column}) < double('inf'), {column}, NULL)"


def normalize_business_type(column: str = "type") -> Column:
    """Trim and lowercase a business type to match the taxonomy."""
    return F.lower(F.trim(column))


def normalize_state(column: str = "state") -> Column:
    return F.upper(F.trim(column))


def normalize_city(column: str = "city") -> Column:
    return F.lower(F.trim(column))


def normalize_business_name(column: str = "name") -> Column:
    """Lowercase a business name and strip non-alphanumeric characters. Return null if the result is empty."""
    return F.nullif(
        F.regexp_replace(F.lower(column), r"[^\p{L}\p{Nd}]+", ""), F.lit("")
    )


def normalize_tract_code(column: str = "census_tract") -> Column:
    """Normalize a census tract code to 11 digits.

    Repairs spreadsheet artifacts: a dropped leading zero, a trailing ``.0`` or scientific notation such as
    ``1.001002037e+09``. Values in scientific notation must be integers of at most 11 digits.
    """
    text = f"trim({column})"
    number = f"try_cast({text} AS double)"
    decimal_places = rf"length(regexp_extract({text}, r'\.([0-9]*[1-9])'))"
    exponent = rf"try_cast(regexp_extract({text}, r'[eE]\+?([0-9]+)') AS double)"
    return F.expr(rf"""
        lpad(CASE
            WHEN {text} RLIKE r'^[0-9]+(\.0)?\z' THEN substring_index({text}, '.', 1)
            WHEN {text} RLIKE r'^[0-9]+(\.[0-9]+)?[eE]\+?[0-9]+\z'
                 AND {decimal_places} <= {exponent} AND {number} < 1e{TRACT_DIGITS}
                THEN string(try_cast({number} AS bigint))
        END, {TRACT_DIGITS}, '0')""")


def unpad_tract_code(column: str = "census_tract") -> Column:
    """Strip leading zeros from a tract code, for systems that store it as a number."""
    return F.ltrim(column, F.lit("0"))


def extract_county_code(column: str = "census_tract") -> Column:
    """Extract the state and county FIPS prefix from a tract code."""
    return F.substring(column, 1, COUNTY_DIGITS)


def parse_positive_number(column: str) -> Column:
    """Parse a finite, positive number in decimal or scientific notation. Return null for any other input."""
    number = f"try_cast(trim({column}) AS double)"
    return F.expr(rf"""
        CASE WHEN trim({column}) RLIKE r'^\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z'
              AND {number} > 0 THEN {finite_sql(number)} END""")


def extract_price_digits(column: str = "price") -> Column:
    """Extract the numeric string from a price such as ``$1,250,000``. Return null for values like ``Unpriced``."""
    stripped = F.trim(F.translate(column, "$,", ""))
    return F.regexp_substr(stripped, F.lit(r"^[0-9]+(?:\.[0-9]+)?\z"))


def parse_price(digits: str) -> Column:
    """Cast the output of :func:`extract_price_digits` to a finite double."""
    return F.expr(finite_sql(f"try_cast({digits} AS double)"))


def clean_square_feet(column: str = "square_foot") -> Column:
    """Return the absolute floor area truncated to an integer, or null on overflow."""
    return F.abs(column).try_cast("int")


def price_per_sqft(digits: str, square_foot: str) -> Column:
    """Compute the price per square foot, rounded half up to cents.

    Uses decimal division because doubles round ties such as 1.005 incorrectly. Ties occur at the third decimal place,
    so truncating the price there does not affect the result. Only prices that overflow the decimal type use doubles.
    """
    decimal_price = rf"try_cast(regexp_substr({digits}, r'^[0-9]+(\.[0-9]{{1,3}})?') AS decimal(24, 3))"
    double_price = finite_sql(f"try_cast({digits} AS double)")
    return F.expr(f"""
        CASE WHEN {square_foot} > 0
             THEN coalesce(double(round({decimal_price} / {square_foot}, 2)), round({double_price} / {square_foot}, 2))
        END""")


def size_category(square_foot: str = "square_foot") -> Column:
    """Bucket a floor area into Large, Medium or Small. A null area is classified as Small."""
    area = F.col(square_foot)
    return F.when(area > 5000, "Large").when(area > 3000, "Medium").otherwise("Small")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(int({days}))")
