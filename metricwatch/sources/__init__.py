"""Readers and writers: landed tables, CSV and JSON logs, alert payloads, reports, JDBC."""
