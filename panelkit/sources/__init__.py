"""Readers and writers: landed parquet tables, wide tables, workbook rows, JSON
payloads, survey extract lines, landed files and CSV hand-over."""
