"""Fault injection that interrupts a job at a chosen write to simulate a node failure."""

import itertools
from collections.abc import Callable, Iterator
from pathlib import Path

FAILURE_MESSAGE = "stopped by the test"


class WriteFailureInjector:
    """Inject failures into table writes under one directory without affecting other directories."""

    def __init__(self) -> None:
        self._writes_left: dict[Path, Iterator[int]] = {}

    def guarding(self, write_fn: Callable) -> Callable:
        def write_or_fail(first_arg, path: str, *args):
            for folder, countdown in self._writes_left.copy().items():
                if Path(path).is_relative_to(folder) and next(countdown) <= 0:
                    raise OSError(FAILURE_MESSAGE)
            return write_fn(first_arg, path, *args)

        return write_or_fail

    def stops(self, job: Callable[[], object], folder: Path, at_write: int) -> bool:
        """Run the job, failing write number `at_write` (1-based) under `folder` and all later ones.

        Return True if the job was interrupted, or False if it finished in fewer writes.
        """
        self._writes_left[folder] = itertools.count(at_write - 1, step=-1)
        try:
            job()
        except Exception as error:
            if FAILURE_MESSAGE not in str(error):
                raise
            return True
        finally:
            del self._writes_left[folder]
        return False
