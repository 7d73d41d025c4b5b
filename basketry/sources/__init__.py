"""Readers and writers: Parquet tables, CSV folders and workbook folders."""
