"""Public exceptions and validation helpers."""

from collections.abc import Collection


class NotFittedError(RuntimeError):
    """Raised when a preprocessor or model is used before it has been fitted."""


def require_choice(setting: str, value: object, choices: Collection) -> None:
    """Raise ``ValueError`` if ``value`` is not one of the allowed ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {setting} {value!r}; choose from {', '.join(map(repr, choices))}"
        )


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
