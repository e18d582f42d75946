"""Per-row write outcome codes, and the exceptions raised when an entire call is rejected."""

OK = "ok"
INVALID_ARGUMENT = "invalid_argument"
ALREADY_EXISTS = "already_exists"
NOT_FOUND = "not_found"


class VicinalError(Exception):
    """Base class for all vicinal errors; ``code`` identifies the error type."""

    code = "unknown"


class InvalidArgument(VicinalError, ValueError):
    """An argument is invalid regardless of the stored state."""

    code = INVALID_ARGUMENT


class AlreadyExists(VicinalError, ValueError):
    """A path or name is already in use."""

    code = ALREADY_EXISTS


class NotFound(VicinalError, LookupError):
    """A collection, field or index does not exist."""

    code = NOT_FOUND


class NotSupported(VicinalError, NotImplementedError):
    """The operation is not supported for this field type."""

    code = "not_supported"


class FailedPrecondition(VicinalError, RuntimeError):
    """The call is well formed, but the session or the stored state does not allow it."""

    code = "failed_precondition"
