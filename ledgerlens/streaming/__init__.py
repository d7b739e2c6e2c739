"""Structured Streaming over delivered ledger files: ingest, row rules, late lines, KPIs and the audit."""
