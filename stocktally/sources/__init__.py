"""Readers and writers: table folders, the job store, delimited files, reports and databases."""
