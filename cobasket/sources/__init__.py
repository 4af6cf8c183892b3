"""Readers and writers: Parquet tables, delivered pair lines, landed JSON lines and itemset reports."""
