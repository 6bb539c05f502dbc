"""DuckDB SQL equivalents of the casts and hashes, used to build expected results in tests."""


def is_number(text: str) -> str:
    return rf"regexp_full_match(trim({text}, ' '), '[+-]?[0-9]+(\.[0-9]+)?')"


def whole(text: str, type_name: str = "INT") -> str:
    integer_part = f"split_part(trim({text}, ' '), '.', 1)"
    return (
        f"CASE WHEN {is_number(text)} THEN TRY_CAST({integer_part} AS {type_name}) END"
    )


def period(text: str) -> str:
    return whole(f"replace({text}, '-', '')")


def money(text: str) -> str:
    return f"CASE WHEN {is_number(text)} THEN TRY_CAST(trim({text}, ' ') AS DECIMAL(20, 2)) END"


def matches_timestamp_pattern(text: str, time_pattern: str = r"\d\d:\d\d:\d\d") -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d( {time_pattern}(\.\d{{1,6}})?)?"
    return f"regexp_full_match(trim({text}, ' '), '{pattern}')"


def time(text: str) -> str:
    matches_pattern = matches_timestamp_pattern(
        text, r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    )
    is_valid = f"{matches_pattern} AND trim({text}, ' ') NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST(trim({text}, ' ') AS TIMESTAMP) END"


def millis_time(text: str) -> str:
    millis = f"({whole(text, 'HUGEINT')})"
    seconds = f"CASE WHEN abs({millis}) < 100000000000000 THEN {millis} // 1000 END"
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def label(text: str) -> str:
    return f"nullif(upper(trim({text}, ' ')), '')"


def hashed(*columns: str) -> str:
    parts = (
        f"coalesce(strlen({name}::TEXT) || ':' || {name}::TEXT, '-')"
        for name in columns
    )
    return f"md5({' || '.join(parts)})"


def year_start(year: str) -> str:
    return f"make_date({year}, 1, 1)::TIMESTAMP"
