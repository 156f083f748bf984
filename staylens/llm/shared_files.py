"""Binary files in the shared folder, written and read by tasks.

The folder may be a path or a URI of any store that pyarrow knows. Each attempt
writes a name of its own, and only names in a job's committed result are read,
so repeated or lost tasks do no harm.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs


def write_file(folder: str, data: bytes) -> str:
    """Write a new file under ``folder`` and return its path."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    return f"{folder}/{name}"


def read_file(file: str) -> np.ndarray:
    """The file's bytes; mapped into memory, not read, where it is on a mounted disk."""
    store, path = fs.FileSystem.from_uri(file)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), np.uint8)
