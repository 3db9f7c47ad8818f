"""Readers and writers for tables, folders of files, object stores and job outputs."""
