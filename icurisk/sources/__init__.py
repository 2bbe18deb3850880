"""Readers and writers: clinical tables, stop words, note exports, and experiment outputs."""
