"""Data quality: check definitions and evaluation, row quarantine and reconciliation."""
