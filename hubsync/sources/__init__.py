"""Readers for Parquet exports, landed JSON and SQL databases, all with explicit schemas."""
