"""Readers and writers: input tables, extract files, published tables and JDBC databases."""
