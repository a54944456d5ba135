"""Business constants of the ledger, kept together so they are easy to audit."""

from __future__ import annotations

# Document types the extractor may return; anything else is parsed but not stored.
INVOICE_RECEIVED = "inv_rec"
INVOICE_SENT = "inv_sent"
RECEIPT_RECEIVED = "rec_rec"
RECEIPT_SENT = "rec_sent"
DOC_TYPES = (INVOICE_RECEIVED, INVOICE_SENT, RECEIPT_RECEIVED, RECEIPT_SENT)
INVOICE_TYPES = (INVOICE_RECEIVED, INVOICE_SENT)
RECEIPT_TYPES = (RECEIPT_RECEIVED, RECEIPT_SENT)

# Item trackers ("buckets"): invoice lines of each side and matched receipt lines of each side.
BUCKET_PAYABLE_INVOICE = "payment_to_be_sent_inv"      # lines of invoices received (we owe)
BUCKET_RECEIVABLE_INVOICE = "payment_to_be_received_inv"  # lines of invoices sent (owed to us)
BUCKET_PAYABLE_RECEIPT = "payment_to_be_done_rec"      # matched lines of receipts received
BUCKET_RECEIVABLE_RECEIPT = "payment_received_rec"     # matched lines of receipts sent

SIDE_RECEIVABLE = "receivable"
SIDE_PAYABLE = "payable"

# Line and document status values.
INCOMPLETE = "Incomplete"
PARTIAL = "Partial"
COMPLETED = "Completed"

# Ingest outcomes of an extractor response.
PARSED = "parsed"
EMPTY = "empty"
MALFORMED = "malformed"

UNKNOWN_ENTITY = "Unknown Entity"

# Merit scoring.
START_MERIT = 100
START_STREAK = 0
CONFIDENCE_THRESHOLD = 90          # a scan below this confidence is an administrative error
ABSENT_CONFIDENCE = 100            # a missing confidence counts as a clean scan
REWARD = 1
REWARD_REASON = "New document processed successfully"
STREAK_REASON_PREFIX = "Administrative error (Streak "
# Penalty by position in an error streak: streak 1, 2, 3, 4, then 5 or more.
STREAK_PENALTIES = (1, 2, 2, 3, 5)

# Price fairness.
DEFAULT_INFLATION = "4.0"          # percent, used when the feed gives no usable rate
INFLATION_MULTIPLIER = 2           # a rise above this many times inflation is unfair
PRICE_PENALTY = 5
FAIR_REASON = "Price hike within acceptable market bounds."
UNFAIR_REASON_PREFIX = "Unfair price hike: "

# Merit event kinds, in their order within one arrival position.
STEP_STREAK = 0
STEP_REWARD = 1
STEP_PRICE = 2
STEP_MANUAL = 3

# Scanned file types the ingest accepts.
ACCEPTED_EXTENSIONS = ("png", "jpg", "jpeg", "pdf")
