"""tallyframe: an invoice and receipt ledger built on Spark DataFrames.

Extractor responses (JSON read from scanned invoices and receipts) become a
ledger of document headers and item lines.  Receipts are matched to the
oldest open invoice line per item, counterparties are scored with rewards and
escalating penalties, price rises are judged against inflation, and reports
summarise fulfilment, outstanding money and score trends.
"""

from tallyframe.session import get_session

__all__ = ["get_session"]
