"""Exceptions for user-correctable errors."""


class InvalidInputError(ValueError):
    """Raised when a job's input lines or saved model are invalid. The CLI reports it without a traceback."""
