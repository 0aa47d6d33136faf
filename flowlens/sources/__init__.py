"""Readers and writers: tables, capture files, CSV, message topics and shared working folders."""
