"""Analyses as functions from DataFrames to a DataFrame.

Short names used in docstrings: od = order_details, mi = menu_items,
om = operational_metrics, cf = customer_feedback, sm = staffing_metrics.
A "real" complaint is a complaint_type that is neither NULL nor ''.
"""
