"""Executor-side functions for downloading, reading and writing documents."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs

from monthline.functions.workers import shipped

# (status, body); the status is None if there was no response.
FetchResponse = tuple[int | None, str | None]

# Responses are much larger than requests, so output batches have their own size limit.
_RESPONSES_PER_BATCH = 256


@shipped
def answer_all(
    answer: Callable[..., FetchResponse],
    arg_columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``http_status`` and ``body`` to each row by calling ``answer`` on ``arg_columns``."""
    for batch in batches:
        for start in range(0, len(batch), _RESPONSES_PER_BATCH):
            chunk = batch.slice(start, _RESPONSES_PER_BATCH)
            statuses, bodies = zip(
                *map(answer, *(chunk[name].to_pylist() for name in arg_columns))
            )
            chunk = chunk.append_column("http_status", pa.array(statuses, pa.int32()))
            yield chunk.append_column("body", pa.array(bodies, pa.string()))


@shipped
def download(base_url: str, path: str, timeout: float) -> FetchResponse:
    """Fetch a URL without retries. Schemes with no status, like ``file``, return 200 on success."""
    url = f"{base_url}/{urllib.parse.quote(path)}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            charset = response.headers.get_content_charset("utf-8")
            text = response.read().decode(charset, errors="replace")
            return response.status or 200, text.removeprefix("\N{BYTE ORDER MARK}")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, LookupError, http.client.HTTPException):
        return None, None


@shipped
def read_file(folder_uri: str, status: int | None, name: str | None) -> FetchResponse:
    """Read a landed document with its original status. A missing file counts as no response."""
    if name is None:
        return status, None
    file_system, root = _open_folder(folder_uri)
    try:
        with file_system.open_input_stream(f"{root}/{name}") as stream:
            return status, stream.read().decode()
    except FileNotFoundError:
        return None, None
    except UnicodeDecodeError:
        return status, None


@shipped
def write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``body`` to its ``file``, if set, and yield the batches without ``body``."""
    file_system, root = _open_folder(folder_uri)
    for batch in batches:
        for name, body in zip(batch["file"].to_pylist(), batch["body"]):
            if name is None:
                continue
            # Write to a temporary file and rename it so task retries never expose a partial file.
            path = f"{root}/{name}"
            temp_path = f"{path}.{uuid.uuid4().hex}"
            file_system.create_dir(path.rpartition("/")[0])
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            file_system.move(temp_path, path)
        yield batch.drop_columns(["body"])


_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory URI to its file system and path, cached so a task connects only once."""
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
    return _filesystem_cache[uri]
