"""Building small song lines and song-file trees for tests."""

from __future__ import annotations

import os

from songlens.schema import FIELD_INDEX, N_FIELDS


def song_line(n_fields: int = N_FIELDS, **fields) -> str:
    """A tab-separated song line with the given fields set and the others empty."""
    values = [""] * max(n_fields, N_FIELDS)
    for name, value in fields.items():
        values[FIELD_INDEX[name]] = str(value)
    return "\t".join(values[:n_fields])


def write_tree(root: str, files: dict[str, list[str]]) -> None:
    """Write files (relative path to lines) under root, each line followed by a line break."""
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write("".join(line + "\n" for line in lines).encode("utf-8"))


def lines_table(spark, rows: list[tuple[str, int, str]]):
    """A song_lines-like table of (file_path, line_no, line)."""
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")
