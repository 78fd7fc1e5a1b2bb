"""Relational operators: parsing, de-duplication, anti joins, counters and marks."""
