"""Reference SQL statements kept beside their operators, keyed by query name."""

from tallyframe.operators import ingest, merit, reconcile, reports
from tallyframe.operators.settlement import (INVOICE_SETTLEMENT_STATUS_SQL, TARGETED_SETTLEMENT_SQL,
                                             UNMATCHED_PAYMENTS_SQL)
from tallyframe.sources.inflation import INFLATION_RATE_SQL
from tallyframe.sources.scans import SCAN_EXTRACTION_GAPS_SQL

QUERIES: dict[str, str] = {
    "targeted_settlement": TARGETED_SETTLEMENT_SQL,
    "invoice_settlement_status": INVOICE_SETTLEMENT_STATUS_SQL,
    "unmatched_payments": UNMATCHED_PAYMENTS_SQL,
    "scan_extraction_gaps": SCAN_EXTRACTION_GAPS_SQL,
    "inflation_rate": INFLATION_RATE_SQL,
    "document_ingest": ingest.DOCUMENT_INGEST_SQL,
    "quarantine_summary": ingest.QUARANTINE_SUMMARY_SQL,
    "duplicate_documents": ingest.DUPLICATE_DOCUMENTS_SQL,
    "daily_intake": ingest.DAILY_INTAKE_SQL,
    "late_documents": ingest.LATE_DOCUMENTS_SQL,
    "open_buckets": ingest.OPEN_BUCKETS_SQL,
    "header_total_check": ingest.HEADER_TOTAL_CHECK_SQL,
    "market_index": ingest.MARKET_INDEX_SQL,
    "market_index_monthly": ingest.MARKET_INDEX_MONTHLY_SQL,
    "fifo_reconcile": reconcile.FIFO_RECONCILE_SQL,
    "payables_reconcile": reconcile.PAYABLES_RECONCILE_SQL,
    "orphan_receipts": reconcile.ORPHAN_RECEIPTS_SQL,
    "receipt_lines": reconcile.RECEIPT_LINES_SQL,
    "bucket_progress": reconcile.BUCKET_PROGRESS_SQL,
    "oldest_open_line": reconcile.OLDEST_OPEN_LINE_SQL,
    "receipt_headers": reconcile.RECEIPT_HEADERS_SQL,
    "item_fulfillment": reports.ITEM_FULFILLMENT_SQL,
    "debt_exposure_lines": reports.DEBT_EXPOSURE_LINES_SQL,
    "debt_exposure_share": reports.DEBT_EXPOSURE_SHARE_SQL,
    "receipt_coverage": reports.RECEIPT_COVERAGE_SQL,
    "invoice_status": reports.INVOICE_STATUS_SQL,
    "entity_registry": merit.ENTITY_REGISTRY_SQL,
    "error_streak": merit.ERROR_STREAK_SQL,
    "streak_penalty": merit.STREAK_PENALTY_SQL,
    "entity_error_profile": merit.ENTITY_ERROR_PROFILE_SQL,
}
