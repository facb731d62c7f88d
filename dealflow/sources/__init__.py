"""Readers and writers: input tables, CSV files, listing pages, databases and the warehouse."""
