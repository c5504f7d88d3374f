"""Readers and writers: raw log tables, the JSON decoder, JDBC extract and CSV export."""
