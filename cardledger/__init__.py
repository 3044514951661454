"""cardledger: clean, check and load raw payment-card feeds with Spark.

Raw landing files (transactions, cards, users and merchant category codes) are
cleaned into typed warehouse tables, checked against the table rules, and
loaded incrementally or as full snapshots, in batch or as files arrive.
"""

__version__ = "0.1.0"
