"""Readers and connectors: the tables at rest, the topic and the live feed."""

from perrong.sources.tables import read_table, stream_folder, stream_table, table_path

__all__ = ["read_table", "stream_folder", "stream_table", "table_path"]
