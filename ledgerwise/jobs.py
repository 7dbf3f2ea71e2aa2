"""Command-line style entry points: each job takes a Spark session and the
folder of a bank snapshot, and returns the job's result as a DataFrame.

The functions here only open the snapshot and call the job with its default
parameters; the work itself lives in ``ledgerwise.plans`` and
``ledgerwise.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.lineage import pin
from ledgerwise.plans import (
    activity,
    anomalies,
    appends,
    audit_trail,
    blocked_funds,
    card_authorisation,
    constrained_load as constrained,
    customers,
    day_close,
    deletes,
    deposit_sums,
    dormancy,
    history,
    integrity,
    loads,
    profiles,
    reports,
    statements,
    status_history,
    stored_profiles,
    transfers,
)
from ledgerwise.session import work_folder
from ledgerwise.sources import writers
from ledgerwise.sources.loader import load_bank, table_path


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_customers(load_bank(spark, path))


def monthly_deposits(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_deposits(load_bank(spark, path))


def deposit_rollup(spark: SparkSession, path: str) -> DataFrame:
    return reports.deposit_rollup(load_bank(spark, path))


def account_activity_ranking(spark: SparkSession, path: str) -> DataFrame:
    return reports.account_activity_ranking(load_bank(spark, path))


def account_type_status_cube(spark: SparkSession, path: str) -> DataFrame:
    return reports.account_type_status_cube(load_bank(spark, path))


def monthly_deposit_totals(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_deposit_totals(load_bank(spark, path))


def account_balances(spark: SparkSession, path: str) -> DataFrame:
    return reports.account_balances(load_bank(spark, path))


def latest_transactions(spark: SparkSession, path: str) -> DataFrame:
    return reports.latest_transactions(load_bank(spark, path))


def latest_audit_entries(spark: SparkSession, path: str) -> DataFrame:
    return reports.latest_audit_entries(load_bank(spark, path))


def transaction_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.transaction_anomalies(load_bank(spark, path))


def transaction_anomaly_codes(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.transaction_anomaly_codes(load_bank(spark, path))


def amount_outliers(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.amount_outliers(load_bank(spark, path))


def blocked_account_activity(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.blocked_account_activity(load_bank(spark, path))


def daily_bursts(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.daily_bursts(load_bank(spark, path))


def unmatched_transfers(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.unmatched_transfers(load_bank(spark, path))


def account_monthly_history(spark: SparkSession, path: str) -> DataFrame:
    return history.account_monthly_history(load_bank(spark, path))


def behaviour_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return history.behaviour_anomalies(load_bank(spark, path))


def volume_spikes(spark: SparkSession, path: str) -> DataFrame:
    return history.volume_spikes(load_bank(spark, path))


def atm_spikes(spark: SparkSession, path: str) -> DataFrame:
    return history.atm_spikes(load_bank(spark, path))


def frequency_spikes(spark: SparkSession, path: str) -> DataFrame:
    return history.frequency_spikes(load_bank(spark, path))


def dormant_reactivations(spark: SparkSession, path: str) -> DataFrame:
    return history.dormant_reactivations(load_bank(spark, path))


def ledger_balance_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return activity.ledger_balance_reconciliation(load_bank(spark, path))


def transfer_leg_matching(spark: SparkSession, path: str) -> DataFrame:
    return activity.transfer_leg_matching(load_bank(spark, path))


def account_daily_activity(spark: SparkSession, path: str) -> DataFrame:
    return activity.account_daily_activity(load_bank(spark, path))


def customer_summary(spark: SparkSession, path: str) -> DataFrame:
    return activity.customer_summary(load_bank(spark, path))


def beneficiary_usage(spark: SparkSession, path: str) -> DataFrame:
    return activity.beneficiary_usage(load_bank(spark, path))


def card_portfolio_summary(spark: SparkSession, path: str) -> DataFrame:
    return activity.card_portfolio_summary(load_bank(spark, path))


def expiring_cards(spark: SparkSession, path: str) -> DataFrame:
    return activity.expiring_cards(load_bank(spark, path))


def card_limit_breaches(spark: SparkSession, path: str) -> DataFrame:
    return activity.card_limit_breaches(load_bank(spark, path))


def customer_audit_trail(spark: SparkSession, path: str) -> DataFrame:
    return activity.customer_audit_trail(load_bank(spark, path))


def monthly_net_flows(spark: SparkSession, path: str) -> DataFrame:
    return activity.monthly_net_flows(load_bank(spark, path))


def status_distribution(spark: SparkSession, path: str) -> DataFrame:
    return profiles.status_distribution(load_bank(spark, path))


def type_distribution(spark: SparkSession, path: str) -> DataFrame:
    return profiles.type_distribution(load_bank(spark, path))


def direction_distribution(spark: SparkSession, path: str) -> DataFrame:
    return profiles.direction_distribution(load_bank(spark, path))


def account_status_distribution(spark: SparkSession, path: str) -> DataFrame:
    return profiles.account_status_distribution(load_bank(spark, path))


def column_profile(spark: SparkSession, path: str) -> DataFrame:
    return profiles.column_profile(load_bank(spark, path))


def column_profile_approx(spark: SparkSession, path: str) -> DataFrame:
    return profiles.column_profile_approx(load_bank(spark, path))


def approx_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return profiles.approx_amount_quantiles(load_bank(spark, path))


def approx_monthly_active_accounts(spark: SparkSession, path: str) -> DataFrame:
    return profiles.approx_monthly_active_accounts(load_bank(spark, path))


def heavy_hitter_accounts(spark: SparkSession, path: str) -> DataFrame:
    return profiles.heavy_hitter_accounts(load_bank(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_not_null(load_bank(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_primary_keys(load_bank(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_unique(load_bank(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_domains(load_bank(spark, path))


def check_types(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_types(load_bank(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_foreign_keys(load_bank(spark, path))


def integrity_report(spark: SparkSession, path: str) -> DataFrame:
    return integrity.integrity_report(load_bank(spark, path))


def load_bank_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows read per table under the declared schemas."""
    return loads.load_report(load_bank(spark, path))


def validated_load(spark: SparkSession, path: str) -> DataFrame:
    return loads.validated_load(load_bank(spark, path))


def reload_bank(spark: SparkSession, path: str) -> DataFrame:
    """Reload the snapshot into the session's work area (a new version each run)."""
    return loads.reload_bank(load_bank(spark, path), writers.work_folder(spark, "reload_bank"))


def write_clustered_transactions(spark: SparkSession, path: str) -> DataFrame:
    return loads.write_clustered_transactions(load_bank(spark, path))


def dedupe_transactions(spark: SparkSession, path: str) -> DataFrame:
    return loads.dedupe_transactions(load_bank(spark, path))


# Default purge used by the delete jobs: customers who own no account, the
# usual offboarding case; it passes the restrict rule and cascades to the
# bridge tables.
def _customers_without_accounts(bank) -> DataFrame:
    return bank.customers.select("id").join(
        bank.accounts.select(F.col("customer_id").alias("id")), "id", "left_anti"
    )


def delete_rows(spark: SparkSession, path: str) -> DataFrame:
    bank = load_bank(spark, path)
    return deletes.delete_rows(bank, "customers", _customers_without_accounts(bank))


def delete_cascade(spark: SparkSession, path: str) -> DataFrame:
    bank = load_bank(spark, path)
    return deletes.delete_cascade(bank, "customers", _customers_without_accounts(bank))


def delete_restrict(spark: SparkSession, path: str) -> DataFrame:
    """Which rows forbid purging closed accounts."""
    bank = load_bank(spark, path)
    closed = bank.accounts.filter(F.lower(F.trim("statut")) == "closed").select("id")
    return deletes.delete_restrict(bank, "accounts", closed)


def delete_set_null(spark: SparkSession, path: str) -> DataFrame:
    """References cleared by purging failed ledger rows."""
    bank = load_bank(spark, path)
    failed = bank.transactions.filter(F.lower(F.trim("status")) == "failed").select("id")
    return deletes.delete_set_null(bank, "transactions", failed)


def validate_transfers(spark: SparkSession, path: str) -> DataFrame:
    return transfers.validate_transfers(load_bank(spark, path))


def settle_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Settle the batch, write every output as a new version, return the decisions."""
    bank = load_bank(spark, path)
    version = transfers.SettlementRun(bank).run()
    return spark.read.parquet(f"{version}/settlement.parquet")


def apply_balance_changes(spark: SparkSession, path: str) -> DataFrame:
    bank = load_bank(spark, path)
    return transfers.apply_balance_changes(bank, transfers.settle_transfers(bank))


def _numbered(bank):
    return transfers.accepted_transfers(transfers.settle_transfers(bank), bank)


def post_transfer_legs(spark: SparkSession, path: str) -> DataFrame:
    return transfers.post_transfer_legs(_numbered(load_bank(spark, path)))


def audit_transfers(spark: SparkSession, path: str) -> DataFrame:
    return transfers.audit_transfers(_numbered(load_bank(spark, path)))


def link_audit_customers(spark: SparkSession, path: str) -> DataFrame:
    bank = load_bank(spark, path)
    return transfers.link_audit_customers(bank, _numbered(bank))


def transfer_receipts(spark: SparkSession, path: str) -> DataFrame:
    return transfers.transfer_receipts(_numbered(load_bank(spark, path)))


def transfer_rejection_summary(spark: SparkSession, path: str) -> DataFrame:
    return transfers.transfer_rejection_summary(transfers.settle_transfers(load_bank(spark, path)))


def append_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The ledger with the settled batch's legs appended, written as a new version."""
    bank = load_bank(spark, path)
    legs = transfers.post_transfer_legs(_numbered(bank))
    version = appends.append_rows(bank, {"transactions": legs}, writers.work_folder(spark, "append_transactions"), F.localtimestamp())
    return spark.read.schema(bank.transactions.schema).parquet(table_path(version, "transactions"))


def set_account_status(spark: SparkSession, path: str) -> DataFrame:
    """Each account's resulting status; the accounts with that status are written to a new version."""
    bank = load_bank(spark, path)
    found = pin(transfers.set_account_status(bank))
    after = found.select("id", "statut_after")
    changed = bank.accounts.join(after, "id").withColumn("statut", F.col("statut_after")).select(bank.accounts.columns)
    writers.write_new_version(changed, writers.work_folder(spark, "set_account_status"), "accounts")
    return found


def account_status_as_of(spark: SparkSession, path: str) -> DataFrame:
    """Statuses at the start of the transfer batch (its earliest request time)."""
    bank = load_bank(spark, path)
    at = bank.transfer_requests.agg(F.min("requested_at")).first()[0]
    return transfers.account_status_as_of(bank, at)


def merge_account_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Next accounts snapshot, written to a new version and read back."""
    bank = load_bank(spark, path)
    balances = transfers.apply_balance_changes(bank, transfers.settle_transfers(bank))
    merged = transfers.merge_account_snapshot(bank, balances, transfers.set_account_status(bank))
    out = writers.write_new_version(merged, writers.work_folder(spark, "merge_account_snapshot"), "accounts")
    return spark.read.schema(merged.schema).parquet(out)


def apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Stage the batch as ledger rows, stamped with the batch's latest request time."""
    bank = load_bank(spark, path)
    now = bank.transfer_requests.agg(F.max("requested_at")).first()[0]
    return transfers.apply_defaults(bank.transfer_requests, now)


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    return transfers.assign_ids(load_bank(spark, path))


def run_analytics_reports(spark: SparkSession, path: str) -> DataFrame:
    from ledgerwise.plans import manifest

    return manifest.run_analytics_reports(load_bank(spark, path))


def transfer_network_components(spark: SparkSession, path: str) -> DataFrame:
    from ledgerwise.plans import network

    return network.transfer_network_components(load_bank(spark, path))


def account_behaviour_clusters(spark: SparkSession, path: str) -> DataFrame:
    from ledgerwise.plans import segments

    return segments.account_behaviour_clusters(load_bank(spark, path))


def learned_transaction_outliers(spark: SparkSession, path: str) -> DataFrame:
    from ledgerwise.plans import segments

    return segments.learned_transaction_outliers(load_bank(spark, path))


def card_spend_by_network(spark: SparkSession, path: str) -> DataFrame:
    return activity.card_spend_by_network(load_bank(spark, path))


def fee_income_by_account_type(spark: SparkSession, path: str) -> DataFrame:
    return activity.fee_income_by_account_type(load_bank(spark, path))


def account_daily_balances(spark: SparkSession, path: str) -> DataFrame:
    return activity.account_daily_balances(load_bank(spark, path))


def transfer_pair_velocity(spark: SparkSession, path: str) -> DataFrame:
    return activity.transfer_pair_velocity(spark.read.parquet(table_path(path, "instant_transfers")))


def account_status_history(spark: SparkSession, path: str) -> DataFrame:
    return status_history.account_status_history(load_bank(spark, path))


def audit_trail_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return audit_trail.audit_trail_reconciliation(load_bank(spark, path))


def renew_cards(spark: SparkSession, path: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    return customers.renew_cards(load_bank(spark, path), as_of)


def dormancy_forecast(spark: SparkSession, path: str, month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    return dormancy.dormancy_forecast(load_bank(spark, path), month)


def end_of_day_close(spark: SparkSession, path: str) -> DataFrame:
    """Close the snapshot's day in a folder of its own; returns each account's closing balance."""
    version = day_close.close_day(load_bank(spark, path), work_folder(spark, "end_of_day_close"))
    return spark.read.parquet(table_path(version, day_close.CLOSING))


def trace_blocked_funds(spark: SparkSession, path: str) -> DataFrame:
    transfers_made = spark.read.parquet(table_path(path, "instant_transfers"))
    return blocked_funds.trace_blocked_funds(load_bank(spark, path).accounts, transfers_made)


def authorise_card_payments(spark: SparkSession, path: str) -> DataFrame:
    return card_authorisation.authorise_card_payments(load_bank(spark, path))


def constrained_load(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the snapshot on top of what ``target`` holds (by default a new, empty bank)."""
    return constrained.constrained_load(load_bank(spark, path), target or work_folder(spark, "constrained_load"))


def stored_monthly_deposits(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """The monthly deposit report from stored sums, after adding the ledger files that ``store`` lacks."""
    bank, store = load_bank(spark, path), store or work_folder(spark, "deposit_sums")
    deposit_sums.update_deposit_sums(bank, store)
    return reports.monthly_deposits(bank, deposit_sums.stored_deposit_sums(spark, store))


def stored_column_profile(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """The ledger's column profile from stored sketches, after adding the snapshot's rows to them."""
    bank, store = load_bank(spark, path), store or work_folder(spark, "column_profile")
    stored_profiles.add_to_profile(bank.transactions, store)
    return stored_profiles.stored_profile(spark, store)


def account_statements(spark: SparkSession, path: str) -> DataFrame:
    """All statements, written to a folder of their own and read back."""
    return statements.write_account_statements(load_bank(spark, path), work_folder(spark, "account_statements"))
