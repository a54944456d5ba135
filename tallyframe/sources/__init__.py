"""Readers for the ledger's raw inputs: extractor responses, scanned files and the inflation feed."""
