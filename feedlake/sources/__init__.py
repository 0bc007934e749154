"""Sources and sinks: tables by location, message topics, and the catalog."""

from feedlake.sources.catalog import (
    list_catalog,
    materialize_table,
    materialize_view,
    register_tables,
    scan_source,
    show_tables,
)
from feedlake.sources.messages import publish_messages, read_messages, read_topics, to_messages
from feedlake.sources.tables import (
    append_table,
    land_bronze,
    read_sink,
    read_table,
    scan_path,
    stream_table,
    write_table,
)

__all__ = [
    "append_table",
    "land_bronze",
    "list_catalog",
    "materialize_table",
    "materialize_view",
    "publish_messages",
    "read_messages",
    "read_sink",
    "read_table",
    "read_topics",
    "register_tables",
    "scan_path",
    "scan_source",
    "show_tables",
    "stream_table",
    "to_messages",
    "write_table",
]
