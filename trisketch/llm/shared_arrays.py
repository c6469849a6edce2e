"""Arrays that tasks write to a shared folder and workers map into memory."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _located(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def store(folder: str, name: str, array: np.ndarray) -> None:
    """Write ``array`` as file ``name``. It appears whole or not at all, so a task may be repeated."""
    system, path = _located(folder)
    system.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array).data.cast("B") if array.size else b"")
    system.move(part, f"{path}/{name}")


def _mapped(path: str, kind: type) -> np.ndarray:
    """The file as an array in mapped memory. The mapping outlives the open file, so any number of arrays can be in use."""
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def opened(folder: str, name: str, kind: type) -> np.ndarray:
    """The array in file ``name``, mapped into memory. From a store without local paths it is first copied to a local file that goes at once."""
    system, path = _located(folder)
    path = f"{path}/{name}"
    if not system.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return _mapped(path, kind)
    with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(path) as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return _mapped(copy.name, kind)
