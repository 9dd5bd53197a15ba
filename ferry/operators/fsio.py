"""Byte-level file operations, used on the driver for publishing exports and
inside tasks for inventories and transfers.

Paths are plain local paths or URIs that ``pyarrow.fs`` understands. Object
stores reached through Hadoop-only schemes (``s3a://``) are mapped to the
matching ``pyarrow`` filesystem.
"""

from __future__ import annotations

import hashlib
import os
import uuid

import pyarrow.fs as pafs

CHUNK = 8 << 20
PARQUET_CODECS = {"UNCOMPRESSED": "NONE", "UNKNOWN": "LZ4"}  # pyarrow has no name for Hadoop's older LZ4 framing


def resolve(path: str, filesystem: pafs.FileSystem | None = None) -> tuple[pafs.FileSystem, str]:
    """Return a filesystem and the path inside it."""
    if filesystem is not None:
        return filesystem, _strip_scheme(path)
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), _strip_scheme(path)
    if "://" in path:
        uri = "s3://" + path[len("s3a://"):] if path.startswith("s3a://") else path
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(path)


class Opener:
    """``resolve`` with the credentials of one store, for the many paths of a task; without a store, the default login."""

    def __init__(self, store=None):
        self.store = store
        self.open: dict[str, pafs.FileSystem] = {}
        self.local = pafs.LocalFileSystem()

    def __call__(self, path: str) -> tuple[pafs.FileSystem, str]:
        if self.store is None:
            return (self.local, os.path.abspath(path)) if path.startswith("/") and "://" not in path else resolve(path)
        scheme = path.split("://", 1)[0] if "://" in path else ""
        if scheme not in self.open:
            self.open[scheme] = self.store.filesystem_for(path)
        return resolve(path, self.open[scheme])


def _strip_scheme(path: str) -> str:
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return path.split("://", 1)[1]
    return path


def parent(path: str) -> str:
    return path.rsplit("/", 1)[0] if "/" in path else ""


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def sidecar(path: str) -> str:
    """Hadoop's checksum file for ``path`` on a local filesystem."""
    folder = parent(path)
    return f"{folder}/.{base_name(path)}.crc" if folder else f".{path}.crc"


def remove_sidecar(fs: pafs.FileSystem, path: str) -> None:
    """Remove Hadoop's checksum file of ``path`` if there is one."""
    crc = sidecar(path)
    if len(base_name(crc).encode("utf-8")) > 255:
        return
    if fs.get_file_info(crc).type == pafs.FileType.File:
        fs.delete_file(crc)


def _name_hash(name: str) -> str:
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:16]


def staging_name(path: str, attempt: str | None = None) -> str:
    """A short hidden name next to ``path``, unique per target and task attempt.

    The target name is hashed so that even 255-byte names leave room.
    """
    tag = attempt or uuid.uuid4().hex[:12]
    return f"{parent(path)}/.ferry-{_name_hash(base_name(path))}-{tag}.part"


def copy_stream(source, sink, limit: int | None = None, digest=None) -> int:
    """Copy bytes and return their number; ``digest``, a hashlib object, takes them in as they pass.

    Without a ``sink`` the bytes are only counted and hashed.
    """
    total = 0
    while True:
        want = CHUNK if limit is None else min(CHUNK, limit - total)
        if want <= 0:
            break
        block = source.read(want)
        if not block:
            break
        if sink is not None:
            sink.write(block)
        if digest is not None:
            digest.update(block)
        total += len(block)
    return total


def copy_file(source: str, target: str) -> None:
    """Copy one file; it appears as ``target`` (parents created, a file replaced) only when complete."""
    source_fs, src = resolve(source)
    fs, dest = resolve(target)
    fs.create_dir(parent(dest), recursive=True)
    staged = staging_name(dest)
    try:
        with source_fs.open_input_stream(src, compression=None) as r, fs.open_output_stream(staged, compression=None) as w:
            copy_stream(r, w)
        replace(fs, staged, dest, sidecar=True)
    finally:
        if fs.get_file_info(staged).type == pafs.FileType.File:
            fs.delete_file(staged)


def move_file(source: str, target: str) -> None:
    """Move one file, by a copy where it can't be renamed. A repeated call finds the file already moved."""
    source_fs, src = resolve(source)
    fs, dest = resolve(target)
    if source_fs.get_file_info(src).type == pafs.FileType.NotFound and fs.get_file_info(dest).type == pafs.FileType.File:
        return
    if source_fs == fs:
        fs.create_dir(parent(dest), recursive=True)
        try:
            return replace(fs, src, dest, sidecar=True)
        except OSError:
            pass  # another disk, or a target that the copy refuses too
    copy_file(source, target)
    source_fs.delete_file(src)


def concatenate(fs: pafs.FileSystem, parts: list[str], target: str) -> int:
    """Write the bytes of ``parts`` one after the other into ``target``."""
    total = 0
    with fs.open_output_stream(target, compression=None) as sink:
        for part in parts:
            with fs.open_input_stream(part, compression=None) as source:
                total += copy_stream(source, sink)
    return total


def join_parquet(fs: pafs.FileSystem, parts: list[str], target: str, group_bytes: int = 64 << 20) -> int:
    """Write the rows of Parquet files that Spark wrote, one file after the other, into ``target``; returns its size.

    Only about one row group of ``group_bytes`` is held at a time. Types, codec and the notes that Spark keeps in the file stay as they are.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    writer = None
    try:
        for part in parts:
            with fs.open_input_file(part) as source:
                file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us", buffer_size=1 << 20, pre_buffer=False)
                if writer is None:
                    kinds = {file.schema.column(i).physical_type for i in range(len(file.schema))}
                    codec = file.metadata.row_group(0).column(0).compression if file.num_row_groups else "SNAPPY"
                    writer = pq.ParquetWriter(
                        target, file.schema_arrow, filesystem=fs, store_schema=False, store_decimal_as_integer=True,
                        compression=PARQUET_CODECS.get(codec, codec), use_deprecated_int96_timestamps="INT96" in kinds)
                    writer.add_key_value_metadata(file.metadata.metadata or {})
                held, size = [], 0
                for batch in file.iter_batches(batch_size=1 << 14):
                    held.append(batch)
                    size += batch.nbytes
                    if size >= group_bytes:
                        writer.write_table(pa.Table.from_batches(held, writer.schema))
                        held, size = [], 0
                if held:
                    writer.write_table(pa.Table.from_batches(held, writer.schema))
    finally:
        if writer is not None:
            writer.close()
    return fs.get_file_info(target).size


def replace(fs: pafs.FileSystem, staged: str, target: str, sidecar: bool = False) -> None:
    """Publish ``staged`` under ``target``, replacing a file but never a folder.

    ``sidecar`` also removes the checksum file of the replaced file. It belongs only to files that
    Hadoop wrote: any other file of that name may be a file of its own.
    """
    current = fs.get_file_info(target)
    if current.type == pafs.FileType.Directory:
        raise IsADirectoryError(f"target is a folder: {target}")
    fs.move(staged, target)
    if sidecar:
        remove_sidecar(fs, target)


def finished_tables(folder: str) -> list[str]:
    """Names of the tables under ``folder`` whose write was finished, in order; a stopped write leaves no mark."""
    fs, inside = resolve(folder)
    names = [i.base_name for i in fs.get_file_info(pafs.FileSelector(inside, allow_not_found=True))]
    return [name for name in sorted(names) if fs.get_file_info(f"{inside}/{name}/_SUCCESS").type == pafs.FileType.File]


def read_bytes(fs: pafs.FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as source:
        return source.read()


def write_bytes(fs: pafs.FileSystem, path: str, data: bytes) -> None:
    with fs.open_output_stream(path, compression=None) as sink:
        sink.write(data)
