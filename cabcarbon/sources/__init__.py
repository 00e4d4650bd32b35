"""File I/O for source data, stage tables and reports."""
