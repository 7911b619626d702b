"""Readers for landed delimited files, Avro-typed feeds and catalog tables."""
