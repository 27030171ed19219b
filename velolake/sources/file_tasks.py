"""Low-level file operations that Spark does not provide: listing, decompression and splitting.

Tasks process one file split (`piece`) at a time. A split is a row with either the file's contents
(`file_bytes`) or its `location`, plus the byte range `begin`..`end` assigned to the task.
Large inputs are streamed, so task memory does not grow with file or archive member size.
"""

import hashlib
import io
import logging
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

from velolake.sources.csv_text import (
    RECORD,
    ends_in_quotes,
    consume_header,
    iter_complete_records,
)

log = logging.getLogger(__name__)

READ_BYTES = 1 << 20
HELD_MEMBER_BYTES = 64 << 20

# Errors raised by zipfile and its codecs for corrupt data, encryption or unsupported compression.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_LINE_END = re.compile(rb"[\r\n]")
_SAFE_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,150}")


class StorageError(Exception):
    """A storage read failed. Unlike file corruption, this fails the task so Spark retries it."""


class CorruptArchiveError(Exception):
    """An archive's directory, or one of its entries, cannot be read."""


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


class _StoredFile(io.RawIOBase):
    """A seekable file that raises `StorageError` so read failures are not treated as corruption."""

    def __init__(self, location: str):
        filesystem, path = resolve(location)
        self._file = filesystem.open_input_file(path)
        self._size = self._file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(0, offset + (0, self._position, self._size)[whence])
        return self._position

    def readinto(self, buffer) -> int:
        try:
            data = self._file.read_at(len(buffer), min(self._position, self._size))
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _open(piece: dict) -> BinaryIO:
    if "file_bytes" in piece:
        return io.BytesIO(piece["file_bytes"])
    return io.BufferedReader(_StoredFile(piece["location"]), READ_BYTES)


def _read_chunks(
    stream: BinaryIO, size: int, limit: float = float("inf")
) -> Iterator[bytes]:
    while limit > 0 and (chunk := stream.read(min(size, limit))):
        limit -= len(chunk)
        yield chunk


def iter_batches(
    rows: Iterable[dict], max_rows: int, target_chars: int
) -> Iterator[list[dict]]:
    """Batch rows, flushing once a batch reaches `max_rows` rows or `target_chars` characters."""
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += sum(
            len(value) for value in row.values() if isinstance(value, str)
        )
        if len(batch) == max_rows or char_count >= target_chars:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def folder_entries(folder: dict) -> Iterator[dict]:
    """Yield a folder's immediate files and subfolders, skipping names that start with a dot."""
    filesystem, path = resolve(folder["location"])
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        is_folder = entry.type == fs.FileType.Directory
        if (entry.is_file or is_folder) and not entry.base_name.startswith("."):
            yield {
                "file_path": folder["file_path"] + entry.base_name + "/" * is_folder,
                "modified_ns": entry.mtime_ns,
                "location": f"{folder['location']}/{entry.base_name}",
                "size": entry.size,
            }


def _open_archive(stream: BinaryIO) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]:
    """Return the archive and its file entries, keeping the last entry for duplicate names."""
    try:
        archive = zipfile.ZipFile(stream)
    except _CORRUPTION_ERRORS as error:
        raise CorruptArchiveError(f"{type(error).__name__}: {error}") from error
    entries = {entry.filename: entry for entry in archive.infolist()}
    return archive, [entry for name, entry in entries.items() if not name.endswith("/")]


def _decompress_entry(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, size: int
) -> Iterator[bytes]:
    try:
        with archive.open(entry) as member:
            yield from _read_chunks(member, size)
    except _CORRUPTION_ERRORS as error:
        raise CorruptArchiveError(f"{type(error).__name__}: {error}") from error


def _csv_entries(entries: list[zipfile.ZipInfo]) -> list[zipfile.ZipInfo]:
    return [entry for entry in entries if entry.filename.lower().endswith(".csv")]


def _entries_in_split(
    piece: dict, entries: list[zipfile.ZipInfo]
) -> list[zipfile.ZipInfo]:
    """Return the entries that start in this split, clamping offsets to the file's bounds."""
    byte_range = range(piece["begin"], piece["end"])
    max_offset = piece["size"] - 1
    return [
        entry
        for entry in entries
        if min(max(entry.header_offset, 0), max_offset) in byte_range
    ]


def _read_source_blocks(chunks: Iterable[bytes]) -> Iterator[dict]:
    blocks = iter_complete_records(chunks)
    header, body = consume_header(blocks)
    yield {"header": header, "body": body}
    yield from ({"header": header, "body": body} for body in blocks)


def _read_plain_blocks(
    stream: BinaryIO, piece: dict, block_bytes: int
) -> Iterator[dict]:
    length = piece["end"] - piece["begin"]
    if piece["begin"] == 0:
        yield from _read_source_blocks(_read_chunks(stream, block_bytes, length))
        return
    header, _ = consume_header(iter_complete_records(_read_chunks(stream, block_bytes)))
    stream.seek(piece["begin"])
    for body in iter_complete_records(
        _read_chunks(stream, block_bytes, length), "utf-8"
    ):
        yield {"header": header, "body": body}


def _read_verified_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, size: int
) -> Iterable[bytes]:
    # The checksum is only verified after a full read, and a corrupt member must produce no rows.
    # Buffer small members in memory; decompress large ones twice, first to verify, then to read.
    if entry.file_size <= HELD_MEMBER_BYTES:
        return list(_decompress_entry(archive, entry, size))
    for _ in _decompress_entry(archive, entry, READ_BYTES):
        pass
    return _decompress_entry(archive, entry, size)


def _with_source_metadata(
    path: str, source: str, blocks: Iterator[dict]
) -> Iterator[dict]:
    try:
        for block_no, block in enumerate(blocks):
            yield {
                "file_path": path,
                "source_file": source,
                "block_no": block_no,
            } | block
    except Exception as error:
        error.add_note(f"While reading {source}")
        raise


def _unreadable_source_row(
    path: str, source: str, error: CorruptArchiveError | None
) -> dict:
    log.warning("Skipping %s: %s", source, error or "it holds no CSV")
    metadata = {"file_path": path, "source_file": source}
    if error is None:
        return metadata | {"problem": "no_csv"}
    return metadata | {"problem": "unreadable", "error_text": str(error)}


def text_blocks(piece: dict, block_bytes: int) -> Iterator[dict]:
    """Yield the split's CSV text as blocks of complete records, each with its source's header.

    Every source yields at least one block; a corrupt source yields only a `problem` row. Any other
    error fails the task, so a source is never partially read.
    """
    path = piece["file_path"]
    is_first_split = piece["begin"] == 0
    with _open(piece) as stream:
        if not path.endswith(".zip"):
            yield from _with_source_metadata(
                path, path, _read_plain_blocks(stream, piece, block_bytes)
            )
            return
        try:
            archive, entries = _open_archive(stream)
        except CorruptArchiveError as error:
            if is_first_split:
                yield _unreadable_source_row(path, path, error)
            return
        members = _csv_entries(entries)
        if is_first_split and not members:
            yield _unreadable_source_row(path, path, None)
        for entry in _entries_in_split(piece, members):
            source = f"{path}::{entry.filename}"
            try:
                chunks = _read_verified_chunks(archive, entry, block_bytes)
            except CorruptArchiveError as error:
                yield _unreadable_source_row(path, source, error)
            else:
                yield from _with_source_metadata(
                    path, source, _read_source_blocks(chunks)
                )


def _find_line_start(stream: BinaryIO, position: int) -> int:
    """Return the offset of the first line start at or after `position`, or EOF if there is none."""
    if position == 0:
        return 0
    stream.seek(position - 1)
    for chunk in _read_chunks(stream, io.DEFAULT_BUFFER_SIZE):
        if line_end := _LINE_END.search(chunk):
            return stream.tell() - len(chunk) + line_end.end()
    return stream.tell()


def quote_states(piece: dict) -> Iterator[dict]:
    """Yield the offset of the split's first record and whether its last line ends inside quotes.

    Both depend on whether the first line starts inside a quoted field. Only the preceding splits
    can determine that, so both cases are reported. A blank split leaves the state unchanged.
    """
    metadata = {
        name: piece[name] for name in ("file_path", "location", "size", "begin")
    }
    if piece["end"] - piece["begin"] == piece["size"]:
        yield metadata | {"start_if_plain": 0}
        return
    with _open(piece) as stream:
        start = _find_line_start(stream, piece["begin"])
        end = _find_line_start(stream, piece["end"])
        stream.seek(start)
        data = stream.read(end - start)
    text = data.decode("utf-8" if start else "utf-8-sig", errors="ignore")
    if not RECORD.search(text) and piece["end"] < piece["size"]:
        return
    quoted_text = '"' + text
    rest_of_record = RECORD.match(quoted_text).group()
    lines_in_record = rest_of_record.count("\n") + rest_of_record.count("\r")
    record_end = next(islice(_LINE_END.finditer(data), lines_in_record, None), None)
    yield metadata | {
        "start_if_plain": start,
        "start_if_quoted": start + record_end.end() if record_end else None,
        "open_if_plain": ends_in_quotes(text),
        "open_if_quoted": ends_in_quotes(quoted_text),
    }


def chunk_digests(piece: dict, chunk_bytes: int) -> Iterator[dict]:
    """Yield a SHA-256 digest for every `chunk_bytes` of each readable CSV in the split."""

    def hash_chunks(
        source: str, chunks: Iterable[bytes], first_chunk_no: int = 0
    ) -> list[dict]:
        metadata = {"source_file": source, "arrived_at": piece["arrived_at"]}
        return [
            metadata
            | {
                "chunk_no": chunk_no,
                "size": len(chunk),
                "digest": hashlib.sha256(chunk).digest(),
            }
            for chunk_no, chunk in enumerate(chunks, first_chunk_no)
        ]

    path, begin = piece["file_path"], piece["begin"]
    with _open(piece) as stream:
        if not path.endswith(".zip"):
            stream.seek(begin)
            chunks = _read_chunks(stream, chunk_bytes, piece["end"] - begin)
            yield from hash_chunks(path, chunks, begin // chunk_bytes)
            return
        try:
            archive, entries = _open_archive(stream)
        except CorruptArchiveError:
            return
        for entry in _entries_in_split(piece, _csv_entries(entries)):
            chunks = _decompress_entry(archive, entry, chunk_bytes)
            with suppress(CorruptArchiveError):
                yield from hash_chunks(f"{path}::{entry.filename}", chunks)


def safe_landing_name(name: str) -> str:
    """Sanitize a file name to prevent path traversal and name collisions."""
    if _SAFE_NAME.fullmatch(name):
        return name
    sanitized = re.sub(r"[^A-Za-z0-9.-]", "_", name)[-100:]
    return f"{hashlib.sha256(name.encode()).hexdigest()[:32]}~{sanitized}"


def _extract_entry(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, copy: BinaryIO
) -> dict | None:
    """Extract the entry into `copy` and return its size and SHA-256, or None if it is corrupt."""
    digest, size = hashlib.sha256(), 0
    try:
        for chunk in _decompress_entry(archive, entry, READ_BYTES):
            digest.update(chunk)
            size += copy.write(chunk)
    except CorruptArchiveError:
        return None
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def _stored_sha256(filesystem: fs.FileSystem, path: str) -> str | None:
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_file(path) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def extract_entries(piece: dict, landing: str) -> Iterator[dict]:
    """Extract the split's entries to `<landing>/<archive>/` and yield a manifest row for each.

    Each entry is written to a temporary file and renamed once complete, so task retries are safe.
    """
    metadata = {"archive_path": piece["file_path"]}
    location = f"{landing}/{safe_landing_name(piece['file_path'])}"
    filesystem, folder = resolve(location)
    with _open(piece) as stream:
        try:
            archive, entries = _open_archive(stream)
        except CorruptArchiveError:
            if piece["begin"] == 0:
                yield metadata | {"member_name": "", "status": "bad_archive"}
            return
        for entry in _entries_in_split(piece, entries):
            filesystem.create_dir(folder)
            name, temp_path = (
                safe_landing_name(entry.filename),
                f"{folder}/.{uuid4().hex}.unfinished",
            )
            with filesystem.open_output_stream(temp_path) as temp_file:
                extracted = _extract_entry(archive, entry, temp_file)
            if extracted and extracted["sha256"] != _stored_sha256(
                filesystem, f"{folder}/{name}"
            ):
                filesystem.move(temp_path, f"{folder}/{name}")
            else:
                filesystem.delete_file(temp_path)
            outcome = {"status": "damaged"}
            if extracted:
                outcome = {
                    "status": "extracted",
                    "location": f"{location}/{name}",
                    **extracted,
                }
            yield metadata | {"member_name": entry.filename} | outcome
