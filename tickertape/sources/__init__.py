"""Readers and writers: topic rows, landed response lines, history tables, the document store."""
