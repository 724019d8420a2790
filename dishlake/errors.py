"""Exceptions that callers can handle. Invalid data is reported in result rows, never raised."""


class DishlakeError(Exception):
    """Base class for all exceptions raised by this package."""


class ConfigurationError(DishlakeError):
    """A setting, platform or integration is missing or malformed."""


class MissingPathError(DishlakeError, FileNotFoundError):
    """An input path or a warehouse does not exist."""


class ConcurrentWriteError(DishlakeError):
    """Another writer committed to the warehouse first, so none of this change was committed."""
