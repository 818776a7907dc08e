"""Readers and writers: input tables, lakehouse tables, the stream, the warehouse."""
