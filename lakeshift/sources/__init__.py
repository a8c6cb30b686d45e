"""Connectors for databases, CSV and Parquet folders, file trees and existing log-based tables."""
