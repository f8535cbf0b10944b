"""Readers and writers for file-based tables, ledger sheets, workbooks, the order line feed and SQL databases."""
