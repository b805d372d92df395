"""Errors that callers are expected to handle."""


class WarehouseError(Exception):
    """Base class for all warehouse errors."""


class InvalidParameter(WarehouseError, ValueError):
    """A report or job was given a value outside its allowed range."""


class UnknownChannel(WarehouseError, LookupError):
    """The channel requested for a report does not exist in the warehouse."""


class MissingInput(WarehouseError, FileNotFoundError):
    """A job's input directory or table does not exist."""


class ConcurrentWrite(WarehouseError):
    """Another job modified the table during this write. Nothing was committed."""


class RejectedInput(WarehouseError):
    """The input for a table overwrite contained no readable records."""


class DataTestsFailed(WarehouseError):
    """At least one data test with error severity failed."""


class RunStopped(WarehouseError):
    """A job received a stop request. Rerun it with the same run id to resume."""
