"""Readers and writers: landed tables, landing-folder CSV, lookups and sinks."""
