"""Yard events: truck arrivals, loading completions and the orders they reference.

An event's ``order_id`` is always an order's *name*, never its numeric id.
"""
