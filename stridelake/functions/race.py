"""Column expressions for raw race results.

Each function takes and returns ``Column`` objects built only from Spark
built-ins, so they stay inside whole-stage code generation and behave the
same in batch and streaming plans.  Bad input never raises: conversions use
the ``try_`` forms and give NULL (the engine runs with ANSI mode on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Race units in the order they are tested: the first substring found wins.
UNIT_ORDER = ("km", "mi", "h", "d")
UNKNOWN_UNIT = "unknown"

# Kilometres per mile, for converting mile races.
KM_PER_MILE = 1.60934

# Athlete country codes that are placeholders, not countries.
REJECTED_COUNTRY_CODES = ("XXX", "ACT")

# Old athlete country codes and the current codes they map to.
COUNTRY_CODE_ALIASES = {
    "DAN": "DEN",
    "IRE": "IRL",
    "GRB": "GBR",
    "SVE": "SWE",
    "MAD": "MDG",
}

# Upper bounds (exclusive) of the age brackets used in age-category labels;
# an age at or above the last bound is labelled with the last bound.
AGE_BRACKETS = (23, 35, 40, 45, 50, 55, 60, 65, 70)


# What a regular expression's ``\\s`` matches.
_WHITE_SPACE = " \t\n\u000b\f\r"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- event name -------------------------------------------------------------

def host_country_code(name: Column | str) -> Column:
    """Text inside the first ``(...)`` pair, upper-cased; '' when there is none."""
    n = _c(name)
    rest = F.substr(n, F.instr(n, "(") + 1)
    inside = F.when(n.contains("(") & rest.contains(")"), F.substring_index(rest, ")", 1))
    return F.upper(inside.when(n.isNotNull(), F.lit("")))


def clean_event_name(name: Column | str) -> Column:
    """Text before the first '(' with spaces trimmed; '' when there is no '('."""
    n = _c(name)
    return F.trim(F.when(n.contains("("), F.substring_index(n, "(", 1)).when(n.isNotNull(), F.lit("")))


# --- distance and unit ------------------------------------------------------

def event_unit_type(distance: Column | str, fallback: str = UNKNOWN_UNIT) -> Column:
    """Classify a raw race length as 'km', 'mi', 'h', 'd' or the fallback."""
    lowered = F.lower(_c(distance))
    expr = None
    for unit in UNIT_ORDER:
        cond = lowered.contains(unit)
        expr = F.when(cond, F.lit(unit)) if expr is None else expr.when(cond, F.lit(unit))
    return expr.otherwise(F.lit(fallback))


def distance_number(distance: Column | str) -> Column:
    """First number in the raw length, as a 32-bit float (NULL when absent)."""
    digits = F.regexp_extract(_c(distance), r"(\d+\.?\d*)", 1)
    return F.when(digits != "", digits.try_cast("float"))


def event_distance_value(number: Column) -> Column:
    """The float length rounded half-up to one decimal."""
    return number.try_cast("decimal(10,1)")


def event_distance_km(number: Column, unit: Column) -> Column:
    """Length in kilometres: miles converted in double precision, timed races NULL."""
    km = (F.when(unit == "mi", number.cast("double") * F.lit(KM_PER_MILE))
          .when(unit == "km", number.cast("double")))
    return km.try_cast("decimal(10,1)")


# --- dates ------------------------------------------------------------------

def _day_month_year_date(year: Column, month: Column, day: Column) -> Column:
    # A cast gives NULL for a day that does not exist, where a date format costs an exception.
    text = F.concat_ws("-", year, month, F.lpad(day, 2, "0"))
    return text.try_cast("date")


def event_dates(dates: Column | str) -> tuple[Column, Column]:
    """Start and end date of a raw date or date range.

    Both dates share the first ``.MM.`` month and the trailing year, so ranges
    that cross a month or a year keep the stored results' long-standing form
    (``30.04.-01.05.2021`` ends on 2021-04-01).
    """
    d = _c(dates)
    start_day = F.regexp_extract(d, r"^(\d+)\.", 1)
    end_day = F.when(d.contains("-"), F.regexp_extract(d, r"-(\d+)\.", 1)).otherwise(start_day)
    month = F.regexp_extract(d, r"\.(\d{2})\.", 1)
    year = F.regexp_extract(d, r"(\d{4})\z", 1)
    return _day_month_year_date(year, month, start_day), _day_month_year_date(year, month, end_day)


# --- performance ------------------------------------------------------------

def is_valid_performance(unit: Column, performance: Column | str) -> Column:
    """Whether the raw performance suits the race: a time for distance races,
    a distance for timed races.  NULL performance is never valid."""
    p = _c(performance)
    distance_race = unit.isin("km", "mi") & p.contains(":")
    timed_race = (unit == "h") & (F.lower(p).contains("km") | F.lower(p).contains("mi"))
    return F.coalesce(distance_race | timed_race, F.lit(False))


def strip_performance_unit(performance: Column | str) -> Column:
    """Drop a final 'h', 'km' or 'mi' (and the white space before it), then trim spaces."""
    p = _c(performance)

    def without_last(letters: int) -> Column:
        return F.rtrim(F.left(p, F.length(p) - letters), F.lit(_WHITE_SPACE))

    return F.trim(F.when(p.endswith("h"), without_last(1))
                  .when(p.endswith("km") | p.endswith("mi"), without_last(2)).otherwise(p))


def performance_hours(performance: Column | str) -> Column:
    """Hours of an 'H:MM:SS' or 'Nd HH:MM:SS' time; NULL for any other text."""
    p = _c(performance)
    clock = r"^(\d+):(\d{2}):(\d{2})\z"
    days = r"^(\d+)d (\d{2}):(\d{2}):(\d{2})\z"

    def part(pattern: str, group: int) -> Column:
        return F.regexp_extract(p, pattern, group).try_cast("double")

    clock_hours = part(clock, 1) + part(clock, 2) / 60.0 + part(clock, 3) / 3600.0
    day_hours = part(days, 1) * 24.0 + part(days, 2) + part(days, 3) / 60.0 + part(days, 4) / 3600.0
    return F.when(p.rlike(clock), clock_hours).when(p.rlike(days), day_hours)


def average_speed_kmh(distance_km: Column, hours: Column) -> Column:
    """Distance over time in km/h, rounded half-up to two decimals."""
    speed = F.when(hours != 0, distance_km.cast("double") / hours)
    return F.round(speed, 2)


# --- keys -------------------------------------------------------------------

def sha256_key(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '_' (NULL parts skipped)."""
    return F.sha2(F.concat_ws("_", *[_c(p) for p in parts]), 256)


# --- numbers ----------------------------------------------------------------

_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*\z"


def year_int(text: Column | str) -> Column:
    """A decimal number text truncated toward zero to int; NULL when it is not one."""
    t = _c(text)
    sign = F.regexp_extract(t, r"^\s*([+-]?)", 1)
    digits = F.regexp_extract(t, r"^\s*[+-]?(\d*)", 1)
    whole = F.when(digits == "", F.lit(0)).otherwise(F.concat(sign, digits).try_cast("int"))
    return F.when(t.rlike(_DECIMAL_TEXT), whole)


def whole_number(text: Column | str) -> Column:
    """An integer text (white space around it allowed) as bigint, else NULL."""
    t = _c(text)
    return F.when(t.rlike(r"^\s*[+-]?\d+\s*\z"), F.trim(t, F.lit(" \t\n\r\f\u000b")).try_cast("bigint"))


def decimal_double(text: Column | str) -> Column:
    """A decimal number text (white space around it allowed) as double, else NULL."""
    t = _c(text)
    return F.when(t.rlike(_DECIMAL_TEXT), F.trim(t, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


# --- countries --------------------------------------------------------------

def normalized_country(code: Column | str) -> Column:
    """Country code with spaces trimmed and upper-cased."""
    return F.upper(F.trim(_c(code)))


def country_kept(normalized: Column) -> Column:
    """False for NULL and placeholder codes."""
    return normalized.isNotNull() & ~normalized.isin(*REJECTED_COUNTRY_CODES)


def replace_country_alias(normalized: Column) -> Column:
    """Map old codes to current ones, leaving other codes unchanged."""
    expr = None
    for old, new in COUNTRY_CODE_ALIASES.items():
        cond = normalized == old
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return expr.otherwise(normalized)


# --- athlete ----------------------------------------------------------------

def age_category_label(gender: Column | str, age: Column) -> Column:
    """Gender followed by the first bracket bound above the age (70 at most)."""
    bound = None
    for limit in AGE_BRACKETS:
        bound = (F.when(age < limit, F.lit(limit)) if bound is None
                 else bound.when(age < limit, F.lit(limit)))
    bound = bound.otherwise(F.lit(AGE_BRACKETS[-1]))
    g = _c(gender)
    return F.when(g.isNotNull() & age.isNotNull(), F.concat(g, bound.cast("string")))
