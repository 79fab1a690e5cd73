"""Sync ERP extracts to warehouse tables: decoding, filtering, merging and auditing."""
