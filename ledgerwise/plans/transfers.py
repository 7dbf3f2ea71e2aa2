"""Validated, double-entry, audited money transfers, decided as a batch.

A batch of transfer requests is decided as if each request ran alone, one
after the other in ``request_id`` order, against the accounts snapshot.

Rules 1-7 (invalid input, amount, same account, unknown accounts, inactive
accounts) depend only on the snapshot. Funds depend on order: a rejection
frees nothing and a credit can fund a later debit. ``plans.settlement``
decides those without replaying the whole batch in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.ledger import distinct_by
from ledgerwise.functions.text import money_text, norm
from ledgerwise.operators.asof import as_of
from ledgerwise.operators.ranking import row_numbers
from ledgerwise.plans import settlement
from ledgerwise.plans.appends import with_defaults
from ledgerwise.sources import writers
from ledgerwise.sources.loader import Bank
from ledgerwise.sources.schema import SCHEMAS
from ledgerwise.operators.lineage import pin, stored

AMOUNT = T.DecimalType(15, 2)
BALANCE = T.DecimalType(20, 2)
SUCCESS = "Virement effectué avec succès"

# (code, reason) of the rules, in the order they are tested.
RULES = (
    (None, "invalid_input"),
    ("45000", "amount_not_positive"),
    ("45000", "same_account"),
    ("45001", "source_not_found"),
    ("45002", "dest_not_found"),
    ("45003", "source_not_active"),
    ("45004", "dest_not_active"),
    ("45005", "insufficient_funds"),
)


def _cents(col: Column) -> Column:
    return (col * 100).cast("bigint")


def _from_cents(col: Column, dtype=BALANCE) -> Column:
    return (col.cast(T.DecimalType(38, 0)) / 100).cast(dtype)


def requests_with_accounts(
    bank: Bank, requests: DataFrame | None = None, changes: DataFrame | None = None
) -> DataFrame:
    """Distinct requests joined to their source and destination accounts.

    With status ``changes``, accounts have the status of the request's moment.
    """
    reqs = distinct_by(requests if requests is not None else bank.transfer_requests, "request_id")
    accounts = bank.accounts.select("id", "amount", "statut", "customer_id")
    src = accounts.select(
        F.col("id").alias("source_id"),
        F.lit(True).alias("_src_found"),
        F.col("amount").alias("source_balance"),
        F.col("statut").alias("source_statut"),
        F.col("customer_id").alias("source_customer_id"),
    )
    dst = accounts.select(
        F.col("id").alias("dest_id"), F.lit(True).alias("_dst_found"), F.col("statut").alias("dest_statut")
    )
    joined = reqs.join(src, "source_id", "left").join(dst, "dest_id", "left")
    if changes is not None:
        states = status_states(bank, changes)
        for side in ("source", "dest"):
            joined = as_of(joined, states, f"{side}_id", "requested_at", "_then")
            joined = joined.withColumn(f"{side}_statut", F.coalesce("_then", f"{side}_statut")).drop("_then")
    return joined


def _static_failure(snapshot_funds: bool) -> tuple[Column, Column]:
    """(code, reason) of the first failing rule; null reason when all pass."""
    checks = [
        F.col("amount").isNull() | F.col("devise").isNull(),
        F.col("amount") <= 0,
        F.col("source_id") == F.col("dest_id"),
        F.col("source_id").isNull() | F.col("_src_found").isNull(),
        F.col("_dst_found").isNull(),
        F.coalesce(norm("source_statut") != "active", F.lit(True)),
        F.coalesce(norm("dest_statut") != "active", F.lit(True)),
    ]
    if snapshot_funds:
        checks.append(F.col("source_balance") < F.col("amount"))
    code = reason = None
    for cond, (c, r) in reversed(list(zip(checks, RULES))):
        code = F.when(cond, F.lit(c).cast("string")).otherwise(code if code is not None else F.lit(None).cast("string"))
        reason = F.when(cond, F.lit(r)).otherwise(reason if reason is not None else F.lit(None).cast("string"))
    return code, reason


def validate_transfers(bank: Bank, requests: DataFrame | None = None) -> DataFrame:
    """Each request judged alone against the unchanged snapshot: its first failing rule."""
    r = requests_with_accounts(bank, requests)
    code, reason = _static_failure(snapshot_funds=True)
    return r.select(
        "request_id",
        "source_id",
        "dest_id",
        "amount",
        "devise",
        reason.isNull().alias("accepted"),
        code.alias("code"),
        reason.alias("reason"),
    )


def settle_transfers(bank: Bank, requests: DataFrame | None = None, changes: DataFrame | None = None) -> DataFrame:
    """Decide a batch as if executed one by one in request_id order.

    Returns one row per distinct request with its outcome and, for accepted
    requests, the source balance right after it. Accounts count with their
    stored status or, with status ``changes``, with that of the request's moment.
    """
    code, reason = _static_failure(snapshot_funds=False)
    judged = requests_with_accounts(bank, requests, changes).select(
        "request_id", "source_id", "dest_id", "amount", "devise", "source_balance", code.alias("_code"), reason.alias("_reason")
    )
    judged = stored(judged, "judged_transfers")  # read for the order of the transfers and for their outcome
    payable = judged.filter(F.col("_reason").isNull()).select(
        "request_id",
        "source_id",
        "dest_id",
        _cents(F.col("amount")).alias("cents"),
        _cents(F.col("source_balance")).alias("open_cents"),
        F.lit("U").alias("state"),
        F.lit(None).cast("bigint").alias("after_cents"),
    )
    numbered = row_numbers(payable, [F.col("request_id").asc()], out="place")
    blocks = numbered.withColumn("block", F.floor((F.col("place") - 1) / settlement.BLOCK)).drop("place")
    decided = settlement.decided(blocks).select("request_id", "state", "after_cents")
    out = judged.join(decided, "request_id", "left")
    accepted = F.col("state") == "A"
    # One row per request, read by every later step: store it once.
    return stored(out.select(
        "request_id",
        "source_id",
        "dest_id",
        "amount",
        "devise",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        F.when(F.col("state") == "R", F.lit("45005")).otherwise(F.col("_code")).alias("code"),
        F.when(F.col("state") == "R", F.lit("insufficient_funds")).otherwise(F.col("_reason")).alias("reason"),
        F.when(accepted, _from_cents(F.col("after_cents"))).alias("solde_source_apres"),
    ), "settled_transfers")


def accepted_transfers(settled: DataFrame, bank: Bank, requests: DataFrame | None = None) -> DataFrame:
    """Accepted requests numbered k = 1, 2, ... by request_id, with their ledger and audit ids.

    ``M`` and ``A`` are the greatest ledger and audit ids (0 when empty); the
    debit leg of transfer k gets ``M + 2k - 1``, the credit ``M + 2k`` and the
    audit row ``A + k``.
    """
    max_tx = bank.transactions.agg(F.max("id")).first()[0] or 0
    max_audit = bank.audit_logs.agg(F.max("id")).first()[0] or 0
    acc = settled.filter(F.col("accepted")).select("request_id", "source_id", "dest_id", "amount", "devise")
    source = requests if requests is not None else bank.transfer_requests
    reqs = distinct_by(source, "request_id").select("request_id", "requested_at")
    numbered = row_numbers(
        acc.join(reqs, "request_id", "inner"), [F.col("request_id").asc()], out="k"
    )
    return with_posting_ids(numbered, F.col("k"), max_tx, max_audit)


def with_posting_ids(accepted: DataFrame, k: Column, max_tx: int, max_audit: int) -> DataFrame:
    """Add the ids of the two ledger legs and the audit row of transfer ``k``, after those that exist."""
    return accepted.select(
        "*",
        (F.lit(max_tx) + 2 * k - 1).cast("bigint").alias("debit_id"),
        (F.lit(max_tx) + 2 * k).cast("bigint").alias("credit_id"),
        (F.lit(max_audit) + k).cast("bigint").alias("audit_id"),
    )


def apply_balance_changes(bank: Bank, settled: DataFrame) -> DataFrame:
    """Every account's balance before and after the accepted transfers."""
    acc = settled.filter(F.col("accepted"))
    deltas = acc.select(
        F.inline(
            F.array(
                F.struct(F.col("source_id").alias("account_id"), (-F.col("amount")).alias("delta")),
                F.struct(F.col("dest_id").alias("account_id"), F.col("amount").alias("delta")),
            )
        )
    ).groupBy("account_id").agg(F.sum("delta").alias("delta"))
    accounts = bank.accounts.select(F.col("id"), F.col("amount").alias("amount_before"))
    return accounts.join(deltas, accounts["id"] == deltas["account_id"], "left").select(
        "id",
        "amount_before",
        (F.col("amount_before") + F.coalesce(F.col("delta"), F.lit(0))).cast(BALANCE).alias("amount_after"),
    )


LEDGER_COLUMNS = [f.name for f in SCHEMAS["transactions"].fields]


def post_transfer_legs(numbered: DataFrame) -> DataFrame:
    """Two completed legs per accepted transfer; the credit points at its debit."""
    legs = numbered.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("debit_id").alias("id"),
                    F.lit("D").alias("direction"),
                    F.lit(None).cast("bigint").alias("parent_transfer_id"),
                    F.col("source_id").alias("account_id"),
                    "amount",
                    "devise",
                    "requested_at",
                ),
                F.struct(
                    F.col("credit_id").alias("id"),
                    F.lit("C").alias("direction"),
                    F.col("debit_id").alias("parent_transfer_id"),
                    F.col("dest_id").alias("account_id"),
                    "amount",
                    "devise",
                    "requested_at",
                ),
            )
        )
    )
    return legs.select(
        "id",
        F.col("amount").cast(AMOUNT),
        F.col("requested_at").alias("date"),
        "direction",
        F.lit("completed").alias("status"),
        "parent_transfer_id",
        "devise",
        "account_id",
        F.lit(1).cast("bigint").alias("type_id"),
        F.lit(2).cast("bigint").alias("payment_method_id"),
        F.lit(None).cast("bigint").alias("card_id"),
    )


def audit_message() -> Column:
    return F.concat(
        F.lit("VIREMENT "),
        money_text("amount"),
        F.lit(" "),
        F.col("devise"),
        F.lit(" | source:#"),
        F.col("source_id").cast("string"),
        F.lit(" → dest:#"),
        F.col("dest_id").cast("string"),
        F.lit(" | tx_debit:#"),
        F.col("debit_id").cast("string"),
        F.lit(" tx_credit:#"),
        F.col("credit_id").cast("string"),
    )


def audit_transfers(numbered: DataFrame) -> DataFrame:
    """One audit row per accepted transfer, tied to its debit leg; the message is never cut."""
    return numbered.select(
        F.col("audit_id").alias("id"),
        F.col("requested_at").alias("time"),
        audit_message().alias("operation"),
        F.lit("transactions").alias("table_name"),
        F.col("debit_id").alias("transaction_id"),
    )


def link_audit_customers(bank: Bank, numbered: DataFrame) -> DataFrame:
    """Links each new audit row to the owner of the source account (not the destination's)."""
    owners = bank.accounts.select(F.col("id").alias("source_id"), "customer_id")
    return numbered.join(owners, "source_id", "inner").select("customer_id", F.col("audit_id").alias("audit_log_id"))


def transfer_receipts(numbered: DataFrame) -> DataFrame:
    """A success receipt per accepted transfer."""
    return numbered.select(
        "request_id",
        F.lit(SUCCESS).alias("statut"),
        F.col("amount").cast(AMOUNT).alias("montant"),
        "devise",
        F.col("source_id").alias("compte_source_id"),
        F.col("dest_id").alias("compte_dest_id"),
        F.col("debit_id").alias("transaction_debit_id"),
        F.col("credit_id").alias("transaction_credit_id"),
        F.col("audit_id").alias("audit_log_id"),
    )


def transfer_rejection_summary(settled: DataFrame) -> DataFrame:
    """Outcome counts and totals per reason (accepted requests under 'accepted')."""
    return (
        settled.select(
            F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reason")).alias("reason"),
            "code",
            "amount",
        )
        .groupBy("reason")
        .agg(
            F.first("code", ignorenulls=True).alias("code"),
            F.count(F.lit(1)).cast("bigint").alias("nb_requests"),
            F.sum("amount").cast(T.DecimalType(25, 2)).alias("total_amount"),
        )
    )


STATUSES = ("active", "blocked", "closed")


def valid_status_changes(bank: Bank, changes: DataFrame | None = None) -> DataFrame:
    """Distinct changes with a normalised, allowed value, on existing accounts."""
    ch = distinct_by(changes if changes is not None else bank.account_status_changes, "change_id")
    return (
        ch.withColumn("statut_norm", norm("new_statut"))
        .filter(F.col("statut_norm").isin(*STATUSES))
        .join(bank.accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    )


def status_states(bank: Bank, changes: DataFrame | None = None) -> DataFrame:
    """(key, moment, value): the status that each account takes at each moment with valid changes."""
    valid = valid_status_changes(bank, changes).filter(F.col("changed_at").isNotNull())
    return valid.groupBy(F.col("account_id").alias("key"), F.col("changed_at").alias("moment")).agg(
        F.max_by("statut_norm", "change_id").alias("value")
    )


def _latest_change(changes: DataFrame) -> DataFrame:
    order = F.struct("changed_at", "change_id")
    return changes.groupBy("account_id").agg(
        F.max_by(F.struct("statut_norm", "change_id"), order).alias("_last")
    ).select("account_id", F.col("_last.statut_norm").alias("statut_norm"), F.col("_last.change_id").alias("change_id"))


def set_account_status(bank: Bank, changes: DataFrame | None = None) -> DataFrame:
    """Each account's status after its latest valid change (latest time, then greatest id)."""
    last = _latest_change(valid_status_changes(bank, changes))
    accounts = bank.accounts.select("id", F.col("statut").alias("statut_before"))
    return accounts.join(last, accounts["id"] == last["account_id"], "left").select(
        "id",
        "statut_before",
        F.coalesce(F.col("statut_norm"), F.col("statut_before")).alias("statut_after"),
        "change_id",
    )


def account_status_as_of(bank: Bank, at, changes: DataFrame | None = None) -> DataFrame:
    """The status each account had at ``at``, from the change history."""
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    valid = valid_status_changes(bank, changes).filter(F.col("changed_at") <= at_col)
    last = _latest_change(valid)
    accounts = bank.accounts.select("id", "statut")
    return accounts.join(last, accounts["id"] == last["account_id"], "left").select(
        "id", F.coalesce(F.col("statut_norm"), norm("statut")).alias("statut")
    )


def merge_account_snapshot(bank: Bank, balances: DataFrame, statuses: DataFrame) -> DataFrame:
    """The next accounts snapshot: settled balances and applied statuses, nothing added or removed."""
    b = balances.select(F.col("id").alias("_bid"), "amount_after")
    s = statuses.select(F.col("id").alias("_sid"), "statut_after")
    a = bank.accounts
    joined = a.join(b, a["id"] == b["_bid"], "left").join(s, a["id"] == s["_sid"], "left")
    return joined.select(
        "id",
        "num_acc",
        "type",
        F.coalesce(F.col("amount_after"), F.col("amount")).cast(BALANCE).alias("amount"),
        "devise",
        "created_at",
        F.coalesce(F.col("statut_after"), F.col("statut")).alias("statut"),
        "customer_id",
    )


def apply_defaults(requests: DataFrame, now) -> DataFrame:
    """Ledger rows staged from transfer requests, omitted columns filled with the schema defaults.

    Supplied values (amount, devise, account) are kept even when null.
    """
    staged = distinct_by(requests, "request_id").select(
        "request_id",
        "amount",
        F.lit("D").alias("direction"),
        "devise",
        F.col("source_id").alias("account_id"),
        F.lit(1).alias("type_id"),
        F.lit(2).alias("payment_method_id"),
    )
    return with_defaults(staged, "transactions", now)


def assign_ids(bank: Bank, requests: DataFrame | None = None) -> DataFrame:
    """Auto-increment ledger ids for new rows, one per request in ascending request_id."""
    max_tx = bank.transactions.agg(F.max("id")).first()[0] or 0
    reqs = distinct_by(requests if requests is not None else bank.transfer_requests, "request_id").select("request_id")
    numbered = row_numbers(reqs, [F.col("request_id").asc()], out="k")
    return numbered.select("request_id", (F.lit(max_tx) + F.col("k")).cast("bigint").alias("id"))


def posted_tables(bank: Bank, settled: DataFrame, numbered: DataFrame, statuses: DataFrame) -> dict[str, DataFrame]:
    """The tables that a settlement changes, as they are after it, and its receipts."""
    return {
        "accounts": merge_account_snapshot(bank, apply_balance_changes(bank, settled), statuses),
        "transactions": bank.transactions.select(*LEDGER_COLUMNS).unionByName(post_transfer_legs(numbered)),
        "audit_logs": bank.audit_logs.unionByName(audit_transfers(numbered)),
        "logs": bank.logs.unionByName(link_audit_customers(bank, numbered)),
        "receipts": transfer_receipts(numbered),
    }


class SettlementRun:
    """A full settlement with every output written once to a new version folder.

    Writes the new accounts snapshot, the ledger with the new legs appended,
    the audit log with the new rows, the new customer links and the receipts.
    Inputs are never modified; a rerun writes an identical new version.
    """

    def __init__(self, bank: Bank, output: str | None = None, requests: DataFrame | None = None):
        self.bank = bank
        self.output = output or writers.work_folder(bank.spark, "settle_transfers")
        self.requests = requests

    def run(self) -> str:
        bank, spark = self.bank, self.bank.spark
        settled = settle_transfers(bank, self.requests)
        numbered = pin(accepted_transfers(settled, bank, self.requests))
        version = writers.new_version(self.output)
        writers.write_table(settled, version, "settlement")
        stored = bank.accounts.select("id", F.col("statut").alias("statut_after"))
        for name, rows in posted_tables(bank, settled, numbered, stored).items():
            writers.write_table(rows, version, name)
        writers.publish(spark, version)
        return version
