"""Exceptions that jobs raise explicitly for a caller or operator to handle."""


class TillguardError(Exception):
    """Base class for all exceptions defined by this library."""


class DataQualityError(TillguardError):
    """Raised in strict mode when a file fails or a row violates a constraint."""


class PresetMismatchError(TillguardError):
    """Raised when a load uses a different preset from the one the warehouse was loaded with."""


class SchemaMismatchError(TillguardError):
    """Raised when a stored table's columns do not match its specification."""


class StaleSnapshotError(TillguardError):
    """Raised when a terminal snapshot is older than the history it would be merged into."""
