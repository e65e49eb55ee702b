"""Builders for small hand-made source rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from drawlake.schemas import ENTRIES, LEDGER, RETAILERS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def retailer(**kw):
    base = {f.name: None for f in RETAILERS.fields}
    base.update(id="r-" + str(kw.get("buyer_account_id", "x")), status="ACTIVE",
                created_at=ts("2024-01-01T00:00:00"), updated_at=ts("2024-01-02T00:00:00"))
    base.update(kw)
    return tuple(base[f.name] for f in RETAILERS.fields)


def entry(**kw):
    base = {f.name: None for f in ENTRIES.fields}
    base.update(id="e", farmer_mobile="9000000000", retailer_account_id="A",
                quantity=Decimal("1"), created_at=ts("2024-11-05T10:00:00"))
    base.update(kw)
    if base["quantity"] is not None and not isinstance(base["quantity"], Decimal):
        base["quantity"] = Decimal(str(base["quantity"]))
    return tuple(base[f.name] for f in ENTRIES.fields)


def movement(**kw):
    base = {f.name: None for f in LEDGER.fields}
    base.update(id="m", retailer_account_id="A", product_id="P", ledger_type="PURCHASE",
                created_at=ts("2024-11-05T10:00:00"))
    base.update(kw)
    for name in ("quantity_change", "balance_after"):
        if base[name] is not None and not isinstance(base[name], Decimal):
            base[name] = Decimal(str(base[name]))
    return tuple(base[f.name] for f in LEDGER.fields)


def frames(spark, retailers=(), entries=(), ledger=()):
    return (spark.createDataFrame(list(retailers), RETAILERS),
            spark.createDataFrame(list(entries), ENTRIES),
            spark.createDataFrame(list(ledger), LEDGER))
