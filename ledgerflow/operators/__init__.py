"""Reusable DataFrame -> DataFrame operators of the warehouse.

Operators take column names as arguments and never read the clock; only the
datasets in ``ledgerflow.plans`` know the sales schema.
"""
