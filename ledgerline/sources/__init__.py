"""Readers and writers: Parquet, CSV, JSON, text and document stores."""
