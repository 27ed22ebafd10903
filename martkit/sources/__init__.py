"""Scans and sinks: delimited files, stage folders and path-based keyed tables."""

from martkit.sources.files import (
    csv_scan,
    csv_sink,
    csv_sink_indexed,
    dataset_scan,
    read_table,
    tsv_scan,
    tsv_sink,
)
from martkit.sources.tables import KeyedTable, conform_schema, connector_append, connector_scan, reduce_to_key

__all__ = [
    "KeyedTable",
    "conform_schema",
    "connector_append",
    "connector_scan",
    "csv_scan",
    "csv_sink",
    "csv_sink_indexed",
    "dataset_scan",
    "read_table",
    "reduce_to_key",
    "tsv_scan",
    "tsv_sink",
]
