"""Job exceptions and error formatting for the run log."""

from __future__ import annotations

ERROR_PREFIX = "ERROR: "
DETAIL_PREFIX = " | DETAIL: "
CONTEXT_PREFIX = " | CONTEXT: "


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table. Nothing is written."""


class RunError(RuntimeError):
    """Raised when a guard check aborts the daily run. Only the run log is updated."""

    def __init__(self, message: str, status: str):
        super().__init__(message)
        self.status = status


def format_error(
    message: str, detail: str | None = None, context: str | None = None
) -> str:
    """Format an error message, appending the detail and context if provided."""
    sections = ((DETAIL_PREFIX, detail), (CONTEXT_PREFIX, context))
    return (
        ERROR_PREFIX
        + message
        + "".join(prefix + text for prefix, text in sections if text)
    )
