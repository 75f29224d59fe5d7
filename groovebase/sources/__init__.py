"""Readers and parsers for the raw release, label, rollup and CSV files, with their quarantines."""
