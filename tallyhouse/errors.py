"""Exceptions raised by warehouse jobs."""


class WarehouseError(Exception):
    """Base class for all tallyhouse exceptions."""


class SchemaMismatchError(WarehouseError):
    """A table or column is missing, or a column's type does not match the declared schema."""


class ConstraintViolationError(WarehouseError):
    """Rows violate a key or allowed-value constraint, or fall outside the target partitions."""


class MissingState(WarehouseError):
    """An incremental job depends on an earlier load that has not completed."""


class ConvergenceError(WarehouseError):
    """An iterative computation did not converge within its iteration limit."""
