"""Data sources and sinks: captured tables, message logs, snapshots and CSV."""
