"""Data I/O: explicit table schemas, CSV exports, JSON documents and shared storage."""
