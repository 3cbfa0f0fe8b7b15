"""Readers for stored tables and incoming TSV hit files."""
