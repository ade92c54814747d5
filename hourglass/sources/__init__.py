"""Scans of registries and landed responses, and Parquet sinks."""
