"""Structured Streaming versions of ingest, scoring, pricing, reconciliation and settlement."""
