"""Readers and writers: table folders, the relational source, CSV extracts and the lake."""
