"""Versioned Parquet tables: each write creates a load folder, and a ledger tracks the loads in each version."""
