"""Pipelines between databases, directories and data lakes. Each reports the outcome for every table or file."""
