"""Sources and sinks: Parquet tables, line files, delimited text."""

from quarry.sources.files import (
    delimited_line,
    publish,
    read_delimited,
    read_edges,
    read_lines,
    read_numbered_lines,
    read_table,
    write_delimited,
    write_lines,
    write_split,
)

__all__ = ["delimited_line", "publish", "read_delimited", "read_edges", "read_lines", "read_numbered_lines", "read_table",
           "write_delimited", "write_lines", "write_split"]
