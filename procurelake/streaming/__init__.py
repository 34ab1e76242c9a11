"""Structured Streaming ingestion of purchase-order lines."""
