"""Edge cases of the alert rules and the monthly history, on hand-built ledgers."""

import datetime as dt

from bankdata import TYPES, T0, account, customer, make_bank, tx
from ledgerwise.plans import history


def bank_of(spark, rows, accounts=None):
    accounts = accounts or [account(1, 100), account(2, 100, statut="Blocked "), account(3, 100, statut="closed")]
    return make_bank(
        spark,
        accounts=accounts,
        customers=[customer(a["customer_id"]) for a in accounts],
        transactions=rows,
        transaction_types=TYPES,
    )


def test_history_skips_idle_months_and_rounds_half_up(spark):
    def at(y, m):
        return dt.datetime(y, m, 15)

    rows = [
        tx(1, 1, "10.00", date=at(2024, 11)),
        tx(2, 1, "10.01", date=at(2024, 12)),
        tx(3, 1, "10.00", date=at(2025, 2)),
    ] + [tx(10 + i, 1, "100", date=at(2025, 3), type_id=3) for i in range(7)]
    b = bank_of(spark, rows)
    h = {(r["annee"], r["mois"]): r for r in history.account_monthly_history(b).collect()}
    march = h[(2025, 3)]
    # three previous active months (Nov, Dec, Feb): mean of 10.00, 10.01, 10.00 = 10.0033 -> 10.00
    assert str(march["moy_volume_3m"]) == "10.00" and march["nb_tx_mois_prec"] == 1
    assert str(march["moy_retraits_3m"]) == "0.00"
    assert h[(2024, 11)]["moy_volume_3m"] is None
    dec = h[(2024, 12)]
    assert str(dec["moy_volume_3m"]) == "10.00"
    feb = h[(2025, 2)]
    # (10.00 + 10.01) / 2 = 10.005 rounds half-up to 10.01
    assert str(feb["moy_volume_3m"]) == "10.01"
    dormant = {(r["annee"], r["mois"]): r["months_idle"] for r in history.dormant_reactivations(b, threshold=5).collect()}
    assert dormant == {}
    dormant = {(r["annee"], r["mois"]): r["months_idle"] for r in history.dormant_reactivations(b, threshold=0).collect()}
    assert dormant == {(2025, 2): 1}
    assert history.atm_spikes(b).count() == 0  # zero baseline never fires
    signals = {r["periode"]: r["signaux_anomalie"] for r in history.behaviour_anomalies(b).collect()}
    assert signals == {"2025-03": "Volume 2x moy. 3 mois (10.00€) | Freq. 3x moy. (1.00 tx/mois)"}
