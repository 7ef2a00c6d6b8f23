"""Spark jobs that show which contracts multisig wallets call, directly and through batches."""

__version__ = "0.1.0"
