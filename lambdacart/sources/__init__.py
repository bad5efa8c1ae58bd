"""Readers and writers: raw text files, warehouse tables and the live topic."""

from lambdacart.sources.tables import (
    Warehouse,
    read_behavior_csv,
    read_category_csv,
    read_input,
)
from lambdacart.sources.topic import read_event_stream, write_events

__all__ = [
    "Warehouse", "read_behavior_csv", "read_category_csv", "read_input",
    "read_event_stream", "write_events",
]
