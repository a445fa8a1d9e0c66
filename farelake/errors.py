"""Custom exceptions."""


class BadInputError(ValueError):
    """Raised when an input exists but is empty or malformed. Not retryable."""
