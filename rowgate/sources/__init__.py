"""Readers: landed lines into person records, and file globs into record sets."""
