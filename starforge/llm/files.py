"""Files of our own formats in storage that all executors share.

Tasks write each file under a temporary name and rename it when it is complete, so
a task that is lost or runs twice never leaves a part of a file under its final name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _located(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return FileSystem.from_uri(uri)


class PendingFile:
    """A file that gets its final name on ``commit``."""

    def __init__(self, folder: str):
        self._fs, self._folder = _located(folder)
        self._fs.create_dir(self._folder, recursive=True)
        self._temporary = f"{self._folder}/_pending-{uuid.uuid4().hex}"
        self._out = self._fs.open_output_stream(self._temporary, compression=None)

    def write(self, data: bytes) -> int:
        return self._out.write(data)

    def tell(self) -> int:
        return self._out.tell()

    def commit(self, name: str) -> None:
        self._out.close()
        self._fs.move(self._temporary, f"{self._folder}/{name}")


@contextmanager
def opened(folder: str, name: str) -> Iterator[NativeFile]:
    """The finished file ``name`` for reading at any place."""
    fs, path = _located(folder)
    with fs.open_input_file(f"{path}/{name}") as f:
        yield f
