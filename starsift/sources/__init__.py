"""Readers and writers: JSON Lines exports, Parquet tables and report documents."""
