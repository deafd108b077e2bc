"""Scans and sinks: landed tables, snapshots derived from them, and logs."""
