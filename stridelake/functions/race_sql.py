"""The cleaning rules as SQL text for DuckDB.

Each function returns an SQL expression over the given column expression.
They mirror ``stridelake.functions.race`` and are used only to state, in
plain SQL over the landed tables, what the reports must return, so that the
tests can compare the Spark plans with an independent engine.
"""

from __future__ import annotations

from stridelake.functions import race


def unit(col: str, fallback: str = race.UNKNOWN_UNIT) -> str:
    whens = " ".join(f"WHEN contains(lower({col}), '{u}') THEN '{u}'" for u in race.UNIT_ORDER)
    return f"(CASE {whens} ELSE '{fallback}' END)"


def valid(unit_col: str, perf: str) -> str:
    return (f"coalesce(({unit_col} IN ('km', 'mi') AND contains({perf}, ':')) OR "
            f"({unit_col} = 'h' AND (contains(lower({perf}), 'km') OR contains(lower({perf}), 'mi'))), false)")


def reason(unit_col: str) -> str:
    return f"(CASE WHEN {unit_col} IN ('d', '{race.UNKNOWN_UNIT}') THEN 'unit' ELSE 'performance' END)"


def clean_name(col: str) -> str:
    return f"trim(regexp_extract({col}, '(?s)^(.*?)\\(', 1), ' ')"


def host(col: str) -> str:
    return f"upper(regexp_extract({col}, '(?s)\\((.*?)\\)', 1))"


def dist_number(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '(\\d+\\.?\\d*)', 1), '') AS FLOAT)"


def dist_value(num: str) -> str:
    return f"TRY_CAST({num} AS DECIMAL(10,1))"


def dist_km(num: str, unit_col: str) -> str:
    return (f"TRY_CAST(CASE WHEN {unit_col} = 'mi' THEN CAST({num} AS DOUBLE) * CAST({race.KM_PER_MILE} AS DOUBLE) "
            f"WHEN {unit_col} = 'km' THEN CAST({num} AS DOUBLE) END AS DECIMAL(10,1))")


def _date(year: str, month: str, day: str) -> str:
    return f"CAST(try_strptime(concat_ws('-', {year}, {month}, lpad({day}, 2, '0')), '%Y-%m-%d') AS DATE)"


def start_date(col: str) -> str:
    return _date(f"regexp_extract({col}, '(\\d{{4}})$', 1)", f"regexp_extract({col}, '\\.(\\d{{2}})\\.', 1)",
                 f"regexp_extract({col}, '^(\\d+)\\.', 1)")


def end_date(col: str) -> str:
    day = (f"(CASE WHEN contains({col}, '-') THEN regexp_extract({col}, '-(\\d+)\\.', 1) "
           f"ELSE regexp_extract({col}, '^(\\d+)\\.', 1) END)")
    return _date(f"regexp_extract({col}, '(\\d{{4}})$', 1)", f"regexp_extract({col}, '\\.(\\d{{2}})\\.', 1)", day)


def strip_perf(col: str) -> str:
    return f"trim(regexp_replace({col}, '\\s*(h|km|mi)$', ''), ' ')"


def sha_key(*parts: str) -> str:
    return f"sha256(concat_ws('_', {', '.join(parts)}))"


def year_int(col: str) -> str:
    digits = f"regexp_extract({col}, '^\\s*[+-]?(\\d*)', 1)"
    sign = f"regexp_extract({col}, '^\\s*([+-]?)', 1)"
    return (f"(CASE WHEN regexp_full_match({col}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') THEN "
            f"TRY_CAST(CASE WHEN {digits} = '' THEN '0' ELSE {sign} || {digits} END AS INTEGER) END)")


def whole_number(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim({col}) AS BIGINT) END)"


def decimal_double(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def norm_country(col: str) -> str:
    return f"upper(trim({col}, ' '))"


def country_kept(norm: str) -> str:
    rejected = ", ".join(f"'{c}'" for c in race.REJECTED_COUNTRY_CODES)
    return f"({norm} IS NOT NULL AND {norm} NOT IN ({rejected}))"


def country_alias(norm: str) -> str:
    whens = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in race.COUNTRY_CODE_ALIASES.items())
    return f"(CASE {norm} {whens} ELSE {norm} END)"


def hours(col: str) -> str:
    clock = "'^(\\d+):(\\d{2}):(\\d{2})$'"
    days = "'^(\\d+)d (\\d{2}):(\\d{2}):(\\d{2})$'"

    def part(p: str, g: int) -> str:
        return f"CAST(regexp_extract({col}, {p}, {g}) AS DOUBLE)"

    return (f"(CASE WHEN regexp_matches({col}, {clock}) THEN {part(clock, 1)} + {part(clock, 2)} / 60.0 + "
            f"{part(clock, 3)} / 3600.0 WHEN regexp_matches({col}, {days}) THEN {part(days, 1)} * 24.0 + "
            f"{part(days, 2)} + {part(days, 3)} / 60.0 + {part(days, 4)} / 3600.0 END)")


def age_label(gender: str, age: str) -> str:
    whens = " ".join(f"WHEN {age} < {b} THEN '{b}'" for b in race.AGE_BRACKETS)
    return (f"(CASE WHEN {gender} IS NOT NULL AND {age} IS NOT NULL THEN "
            f"{gender} || (CASE {whens} ELSE '{race.AGE_BRACKETS[-1]}' END) END)")
