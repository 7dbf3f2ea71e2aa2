"""Column expressions shared by the jobs: text codes, decimals, ledger selections."""
