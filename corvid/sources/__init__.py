"""Readers and writers: tables, raw text lines, report files."""
