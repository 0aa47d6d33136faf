"""SQL expressions for UTC time bucketing, independent of the session time zone."""

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def floor_to(value: str, step: int) -> str:
    """Round an integer down to the nearest multiple of ``step``."""
    return f"({value} - pmod({value}, {step}L))"


def period_start(timestamp: str, period_seconds: int) -> str:
    """Truncate a timestamp to the start of its time bucket of length ``period_seconds``."""
    return (
        f"timestamp_seconds({floor_to(f'unix_seconds({timestamp})', period_seconds)})"
    )


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({floor_to(f'unix_seconds({timestamp})', DAY_SECONDS)} DIV {DAY_SECONDS}))"
