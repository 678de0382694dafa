"""Readers and writers: explicit table schemas, landed vendor files, bar
batches, spreadsheet cells, account exports, and Parquet/CSV/text writers."""
