"""Files that tasks write and read by byte range, on any file system that PyArrow reaches."""

import hashlib
import uuid
from typing import Self

from pyarrow import fs


class AtomicTaskFile:
    """A new file in `folder` that takes its name, from its content, only once it is complete.

    A task that dies leaves at most a hidden file, and a repeated task arrives at the same name again.
    """

    def __init__(self, folder: str):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Write `data`, and return its offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def finish(self, suffix: str) -> str:
        """Close the file, and return its name."""
        self._stream.close()
        name = self._digest.hexdigest() + suffix
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


class RangeReader:
    """Reads byte ranges of the files in `folder`, and keeps the last one open."""

    def __init__(self, folder: str):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._name = self._file = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._file is not None:
            self._file.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._files.open_input_file(
                f"{self._folder}/{name}"
            )
        return self._file.read_at(length, offset)
