"""Builders of small transaction tables for tests.

All customers, products and invoices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from basketry.schemas import TRANSACTIONS_SCHEMA

RAW_COLUMNS = "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, " \
              "price double, customer_id double, country string, source_file string, sheet_name string, sheet_row bigint"


def day(s: str, hour: int = 10, minute: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(s)
    return dt.datetime(d.year, d.month, d.day, hour, minute)


def transactions(spark, rows):
    """rows: (invoice, when, product, quantity, line_total[, customer, price]) in source order."""
    out = []
    for i, r in enumerate(rows):
        invoice, when, product, qty, total = r[:5]
        customer = r[5] if len(r) > 5 else "C1"
        price = r[6] if len(r) > 6 else (total / qty if qty else 0.0)
        cancel = invoice.startswith("C")
        valid = customer is not None and not cancel and qty > 0 and price > 0
        out.append((invoice, product, None, qty, when, price, customer, "Testland",
                    cancel, float(total), valid, "file.xlsx", "Sheet", i + 2))
    return spark.createDataFrame(out, TRANSACTIONS_SCHEMA)
