"""Exceptions that callers and schedulers are expected to handle."""

from collections.abc import Callable
from contextlib import suppress
from typing import TypeVar

_Result = TypeVar("_Result")


class MeterlakeError(Exception):
    """Base class for all errors explicitly raised by this package."""


class InvalidArgument(MeterlakeError, ValueError):
    """A job received an invalid date, range, page or location."""


class NothingFound(MeterlakeError, LookupError):
    """A query that must return rows returned none."""


class LoadFailed(MeterlakeError):
    """A load or migration could not produce a usable table."""


class DeliveryFailed(MeterlakeError):
    """One or more messages were not delivered to a topic."""


class OutOfOrder(MeterlakeError):
    """A message arrived out of order within its topic partition."""


class CleanupFailed(MeterlakeError):
    """Meters were deleted, but orphaned readings remain. Rerunning the job removes them."""


class WriteConflict(MeterlakeError):
    """A concurrent writer modified the target first. No changes were applied; retrying is safe."""


def retry_on_conflict(
    operation: Callable[[], _Result], max_attempts: int = 5
) -> _Result:
    """Run ``operation``, retrying on ``WriteConflict``. It must reopen its tables on each call."""
    for _ in range(max_attempts - 1):
        with suppress(WriteConflict):
            return operation()
    return operation()
