"""Readers and writers: landed text lines, typed tables, tab-separated tables and reports."""
