"""File access from Spark tasks, where the Hadoop FileSystem API is unavailable.

This module is pickled by value with the tasks, so executors do not need the package installed.
"""

import re
import sys
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_BYTES = 1 << 16


def resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+:)?(//[^/]*)?(.*)", location, re.DOTALL
    ).groups()
    scheme = {None: "file:", "s3a:": "s3:"}.get(scheme, scheme)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}{authority or '//'}{quote(path)}")


def read_first_lines(uris: pa.Array) -> pa.Array:
    """Read each file's first line as bytes, matching Spark's text reader; null for empty files."""
    return pa.array([_read_first_line(uri) for uri in uris.to_pylist()], pa.binary())


def _read_first_line(uri: str) -> bytes | None:
    filesystem, path = resolve_filesystem(unquote(uri))
    buffer = b""
    with filesystem.open_input_stream(path) as stream:
        while not re.search(b"[\r\n]", buffer) and (chunk := stream.read(_READ_BYTES)):
            buffer += chunk
    return buffer.splitlines()[0].removeprefix(b"\xef\xbb\xbf") if buffer else None
