"""Exceptions raised by tableferry."""


class LoadError(Exception):
    """Base class for all exceptions in this package."""


class SettingsError(LoadError, ValueError):
    """The load configuration is incomplete or inconsistent."""


class SchemaMismatch(LoadError):
    """A required column is missing, or a column is not in the target schema."""


class TargetExists(LoadError):
    """The target already exists and the write mode does not allow modifying it."""


class TargetMissing(LoadError):
    """The target was read before it was created."""
