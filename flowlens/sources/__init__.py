"""Readers and writers for the flow tables."""

from flowlens.sources.sinks import (append_missing, replace_partitions, replace_table, without_stored,
                                    write_text_document)
from flowlens.sources.tables import FlowTables, load_tables, read_table

__all__ = ["FlowTables", "load_tables", "read_table", "append_missing", "replace_partitions", "replace_table",
           "without_stored", "write_text_document"]
