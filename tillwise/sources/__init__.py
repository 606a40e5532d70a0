"""Data I/O: declared schemas, file formats, stored HTML and shared storage."""
