"""Job exit statuses and precondition errors."""

from enum import IntEnum


class Outcome(IntEnum):
    """Final status of a job. Also used as the CLI exit code, where 1 is a crash and 2 is a usage error."""

    DONE = 0
    STORE_REFUSED = 3
    BAD_RESPONSE = 4
    NO_ANSWER = 5
    TESTS_FAILED = 6


class JobPreconditionError(RuntimeError):
    """Raised when a job fails a precondition, before it has modified any data."""

    outcome: Outcome


class WarehouseStateError(JobPreconditionError):
    """Raised when existing warehouse data prevents the job from running."""

    outcome = Outcome.STORE_REFUSED


class BulkMismatchError(JobPreconditionError):
    """Raised when no pair reconciles between the bulk files and the API data."""

    outcome = Outcome.BAD_RESPONSE


class InvalidBuildError(JobPreconditionError):
    """Raised when the last build failed its tests or did not complete."""

    outcome = Outcome.TESTS_FAILED
