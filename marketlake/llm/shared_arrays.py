"""Numpy arrays in the shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import shutil
import tempfile
import uuid

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem

_mapped: dict[str, np.ndarray] = {}


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its name in one step, so that a repeated task leaves one whole file."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    part = f"{path}/_{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")
    files.move(part, f"{path}/{name}")


def mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """The array as a read-only map of its file, empty if there is none.

    A file that is not on a mounted disk is fetched once.
    """
    key = f"{folder}/{name}"
    if key not in _mapped:
        files, path = FileSystem.from_uri(key)
        if not files.get_file_info(path).size:
            _mapped[key] = np.zeros(0, dtype=dtype)
        elif isinstance(files, LocalFileSystem):
            _mapped[key] = np.memmap(path, dtype=dtype, mode="r")
        else:
            with files.open_input_stream(path) as source, tempfile.NamedTemporaryFile() as copy:
                shutil.copyfileobj(source, copy)
                copy.flush()
                _mapped[key] = np.memmap(copy.name, dtype=dtype, mode="r")
    return _mapped[key]
