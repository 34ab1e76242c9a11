"""Readers for staged tables and landed raw files."""
