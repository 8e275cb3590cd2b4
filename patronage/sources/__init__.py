"""Data I/O: declared schemas, CSV exports, keyed tables and the shared working directory."""
