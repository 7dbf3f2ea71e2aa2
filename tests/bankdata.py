"""Small hand-built banks for unit tests (every value here is made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerwise.sources.loader import Bank
from ledgerwise.sources.schema import SCHEMAS

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)


def table(spark, name, rows):
    fields = [f.name for f in SCHEMAS[name].fields]
    data = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, SCHEMAS[name])


def make_bank(spark, **tables) -> Bank:
    frames = {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Bank.from_frames(spark, frames)


def account(i, amount, statut="active", customer_id=None, type_="Courant"):
    return {
        "id": i,
        "num_acc": f"ACC{i:06d}",
        "type": type_,
        "amount": Decimal(str(amount)),
        "devise": "EUR",
        "created_at": T0,
        "statut": statut,
        "customer_id": customer_id if customer_id is not None else i,
    }


def customer(i, name=None):
    return {"id": i, "name": name or f"Client {i}", "email": f"c{i}@example.test", "phone": f"+3300{i:06d}", "created_at": T0}


def tx(i, account_id, amount, direction="D", status="completed", type_id=2, date=T0, parent=None, devise="EUR", card_id=None):
    return {
        "id": i,
        "amount": None if amount is None else Decimal(str(amount)),
        "date": date,
        "direction": direction,
        "status": status,
        "parent_transfer_id": parent,
        "devise": devise,
        "account_id": account_id,
        "type_id": type_id,
        "payment_method_id": 2,
        "card_id": card_id,
    }


def request(rid, source, dest, amount, devise="EUR", at=T0):
    return {
        "request_id": rid,
        "source_id": source,
        "dest_id": dest,
        "amount": None if amount is None else Decimal(str(amount)),
        "devise": devise,
        "requested_at": at,
    }


TYPES = [
    {"id": i + 1, "label": label}
    for i, label in enumerate(
        ["Virement", "Paiement CB", "Retrait DAB", "Dépôt espèces", "Prélèvement", "Remboursement", "Frais bancaires"]
    )
]
