"""loanbook: consumer-lending portfolio analytics on Spark DataFrames.

Raw borrower, account, statement and payment feeds go through staging
(`loanbook.operators.staging`), a per-statement feature table
(`loanbook.operators.features`), the wide monthly credit report
(`loanbook.operators.reporting`), portfolio and dashboard roll-ups
(`loanbook.operators.monitoring`), data-quality checks
(`loanbook.operators.quality`) and a row-versioned borrower history
(`loanbook.operators.history`). Stored tables, merges and incremental
refreshes live in `loanbook.plans`; streaming jobs in
`loanbook.streaming`.
"""

from loanbook.config import RiskConfig

__all__ = ["RiskConfig"]
