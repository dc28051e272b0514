"""Readers and writers: typed ERP tables, the journal-line change feed,
bank statement files and report exports."""
