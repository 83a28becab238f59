"""Job settings validation, run before any data is read or written."""

import re

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class SettingsError(ValueError):
    """Raised when a job is started with missing or invalid settings."""


def require_settings(**settings: object) -> None:
    """Raise a single ``SettingsError`` listing any settings that are ``None`` or blank."""
    missing = sorted(
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    )
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")


def validate_name(name: str) -> str:
    """Validate that ``name`` is safe as both a directory name and an unquoted SQL identifier, and return it."""
    if not _NAME_PATTERN.fullmatch(name):
        raise SettingsError(
            f"{name!r} is not a valid name: it must match {_NAME_PATTERN.pattern}"
        )
    return name
