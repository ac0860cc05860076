"""Readers and writers for input files, tables, rule catalogs and job outputs."""
