"""Readers for the input tables, table writers and the distributed fetch job."""
