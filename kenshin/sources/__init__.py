"""Readers: feed tables, delivered CSV files, XML documents and ZIP archives."""
