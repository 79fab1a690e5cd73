"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*`` function takes streaming DataFrames and returns the running query. Without an
``interval`` the query processes all available data and stops; on restart it resumes from its
checkpoint. No job uses a watermark, because data can arrive days late and must not be dropped.
"""
