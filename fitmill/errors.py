"""Exceptions raised when a job's input or configuration cannot produce a correct result."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

_FAILED_READ_PATTERN = re.compile(r"\[FAILED_READ_FILE\b.*? file (\S+)\. ")


class FitmillError(Exception):
    """Base class for fitmill exceptions."""


class SetupError(FitmillError):
    """The Spark session is missing a required setting."""


class InputError(FitmillError, ValueError):
    """The input cannot be read or does not match the expected format."""


class TrainingDataError(FitmillError, ValueError):
    """No model can be fitted: there are no training rows, or a class is missing."""


class OutputError(FitmillError):
    """The output cannot be written."""


@contextmanager
def naming_unreadable_files() -> Iterator[None]:
    """Re-raise a task's file read failure, such as a truncated archive, as an `InputError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := _FAILED_READ_PATTERN.search(str(error)):
            raise InputError(
                f"cannot read {match[1]}: the file is damaged or gone"
            ) from error
        raise
