"""Exception types that callers can handle individually."""


class LakeshiftError(Exception):
    """Base class for all exceptions defined by this package."""


class TableExistsError(LakeshiftError):
    """The table cannot be created because one already exists at the path."""


class TableNotFoundError(LakeshiftError):
    """No table has been committed at the path."""


class SchemaMismatchError(LakeshiftError):
    """The data has missing columns, extra columns or different types compared with the table schema."""


class UnknownVersionError(LakeshiftError):
    """The requested version does not exist in the table history."""


class VersionUnavailableError(LakeshiftError):
    """The version exists in the table history, but some of its data files are missing."""


class ConcurrentWriteError(LakeshiftError):
    """Another writer committed to the table first."""


class DuplicateKeyError(LakeshiftError):
    """Multiple changes share a key, with no ordering to determine precedence."""


class UnreadableLogError(LakeshiftError):
    """The commit log is incomplete, is corrupt or requires a newer reader."""


class TargetCollisionError(LakeshiftError):
    """Multiple sources would be written to the same target."""


class DatabaseUnavailableError(LakeshiftError):
    """The database does not exist or refuses the connection."""


class PublishError(LakeshiftError):
    """The rows received by the database do not match the rows sent."""


class JobFailedError(LakeshiftError):
    """A multi-table job finished with failures that the caller treats as fatal."""
