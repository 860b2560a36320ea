"""Readers and writers for Parquet, CSV, JDBC, RDF/XML, published tables and scratch storage."""
