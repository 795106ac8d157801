"""SQL fragments shared by the statements (DuckDB dialect) that state the jobs' expected results."""

from reelflow.functions.digits import ASCII_EQUIVALENTS, UNICODE_DIGITS


def unicode_digits_sql(expr: str) -> str:
    """SQL predicate: ``expr`` is non-empty and only Unicode decimal digits."""
    return f"coalesce(regexp_full_match({expr}, '\\p{{Nd}}+'), false)"


def unicode_number_sql(expr: str) -> str:
    """SQL expression: the bigint value of an all-digit text in any script."""
    return f"TRY_CAST(translate({expr}, '{UNICODE_DIGITS}', '{ASCII_EQUIVALENTS}') AS BIGINT)"
