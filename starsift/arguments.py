"""Argument validators that fail fast, before any Spark job starts."""

from collections.abc import Collection


def require_at_least(minimum: int, **values: int | None) -> None:
    """Raise ``ValueError`` if any keyword argument is ``None`` or less than ``minimum``."""
    for name, value in values.items():
        if value is None or value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_one_of(choices: Collection[str], **values: str) -> None:
    """Raise ``ValueError`` if any keyword argument is not in ``choices``."""
    for name, value in values.items():
        if value not in choices:
            raise ValueError(
                f"{name} must be one of {', '.join(choices)}, got {value!r}"
            )
