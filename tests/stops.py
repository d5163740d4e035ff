"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from smeltery.sources.storage import Storage


class SimulatedCrash(RuntimeError):
    pass


@contextmanager
def stop_before_publication(number):
    """Allow ``number`` commits, then crash. Later writes leave uncommitted data files behind."""
    original_create_file = Storage.create_file
    attempts = count()

    def create_file_or_crash(storage, path, text):
        if next(attempts) >= number:
            raise SimulatedCrash(path)
        return original_create_file(storage, path, text)

    with patch.object(Storage, "create_file", create_file_or_crash):
        yield
