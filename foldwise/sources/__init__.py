"""Readers and writers for tables, directories of text files, job outputs and fitted models."""
