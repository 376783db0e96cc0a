"""Byte-level access to shared storage from inside a task."""

from __future__ import annotations

from pricetide.sources.files import resolve_filesystem


def read_range(path: str, offset: int, size: int) -> bytes:
    file_system, fs_path = resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        data = file.read_at(size, offset)
    if len(data) != size:
        raise ValueError(f"{path} ends before byte {offset + size}")
    return data
