"""Readers for permit reports, layers and corrections, and the table sinks."""
