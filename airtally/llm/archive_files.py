"""Files of gzip members that tasks write to shared storage and read by byte range."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 31
_MAX_OPEN_FILES = 64
_SCAN_BYTES = 32 * 1024
_HEAD_BYTES = 1024 * 1024


class ArchiveFolder:
    """A folder as a task reaches it, on any file system that Arrow supports."""

    def __init__(self, uri: str) -> None:
        self.files, self.path = fs.FileSystem.from_uri(
            quote(uri.replace("s3a:", "s3:"), ":/@")
        )

    def open(self, name: str) -> pa.NativeFile:
        """A file for :func:`read_member`, or to be read whole."""
        return self.files.open_input_file(f"{self.path}/{name}")

    def members(self, name: str) -> Iterator["Member"]:
        """Walk through a file of any size, with members of any size, in bounded memory."""
        offset, ahead = 0, b""
        with self.files.open_input_stream(f"{self.path}/{name}", None, 1 << 20) as file:
            while ahead := ahead or file.read(_SCAN_BYTES):
                inflater, length, size, head = (
                    zlib.decompressobj(_GZIP_WBITS),
                    0,
                    0,
                    b"",
                )
                while not inflater.eof:
                    if not (ahead := ahead or file.read(_SCAN_BYTES)):
                        raise ValueError("the last gzip member is cut off")
                    content = inflater.decompress(ahead)
                    head += content[: _HEAD_BYTES - len(head)]
                    size += len(content)
                    length += len(ahead) - len(inflater.unused_data)
                    ahead = inflater.unused_data
                yield Member(offset, length, size, head)
                offset += length

    @contextmanager
    def create(self, suffix: str, level: int = 6) -> Iterator["MemberWriter"]:
        """A new file that appears when the block ends, named after its content.

        So a task that dies leaves no visible file, and its second attempt makes no second copy.
        """
        pending = f"{self.path}/_pending-{uuid.uuid4().hex}"
        out = self.files.open_output_stream(
            pending, compression=None, buffer_size=1 << 20
        )
        writer = MemberWriter(out, suffix, level)
        try:
            with out:
                yield writer
        except Exception:
            self.files.delete_file(pending)
            raise
        self.files.move(pending, f"{self.path}/{writer.name}")


class Member(NamedTuple):
    """A member's byte range in its file, and the ``size`` and first megabyte of its content."""

    offset: int
    length: int
    size: int
    head: bytes


class MemberReader(ExitStack):
    """Reads members of any of a folder's files, and keeps some of those open within its block."""

    def __init__(self, folder: ArchiveFolder) -> None:
        super().__init__()
        self._folder = folder
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, name: str, offset: int, length: int) -> bytes:
        """The content of the member in that byte range of a file."""
        if name not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self.close()
                self._open.clear()
            self._open[name] = self.enter_context(self._folder.open(name))
        return read_member(self._open[name], offset, length)


class MemberWriter:
    """Appends separately compressed members, which together are an ordinary gzip file."""

    def __init__(self, out: pa.NativeFile, suffix: str, level: int) -> None:
        self._out = out
        self._suffix = suffix
        self._level = level
        self._digest = hashlib.sha256()
        self.size = 0

    @property
    def name(self) -> str:
        """The file's name, once all members are written."""
        return self._digest.hexdigest()[:24] + self._suffix

    def append(self, content: bytes) -> tuple[int, int]:
        """Write a member and return its offset and length."""
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self._out.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """The content of one member, by one range read. Its checksum is verified."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
