"""Readers and writers: stored tables, text files, record files, reports and logs."""
