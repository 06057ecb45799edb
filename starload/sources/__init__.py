"""Readers of the ERP extract under its declared schema."""

from starload.sources.parquet import ErpSource, conform, read_table

__all__ = ["ErpSource", "conform", "read_table"]
