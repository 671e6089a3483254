"""Files that tasks write to and read from the cluster's shared folder.

Names are unique to each attempt of a task.  A job lists the files of the attempts
that succeeded in a table of its own, so a repeated or lost attempt leaves at most a
file that nothing reads.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def new_name(folder: str, kind: str) -> str:
    """A path in ``folder`` that no other task uses."""
    return f"{folder}/{kind}-{uuid.uuid4().hex}"


@contextmanager
def output(path: str):
    """A binary output stream to ``path``, with its folder made."""
    system, at = fs.FileSystem.from_uri(path)
    system.create_dir(at.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(at, compression=None) as stream:
        yield stream


def read_range(path: str, start: int, stop: int) -> bytes:
    """The bytes of ``path`` from ``start`` up to ``stop``."""
    system, at = fs.FileSystem.from_uri(path)
    with system.open_input_file(at) as file:
        return file.read_at(stop - start, start)


def mapped(path: str, dtype: str) -> np.ndarray:
    """A flat file of numbers: memory-mapped from a mounted folder, else read."""
    system, at = fs.FileSystem.from_uri(path)
    if not system.get_file_info(at).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(at, dtype, "r")
    with system.open_input_file(at) as file:
        return np.frombuffer(file.read(), dtype)


def table(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """``rows`` as one Arrow batch."""
    return pa.RecordBatch.from_pylist(rows, schema)
