"""DataFrame -> DataFrame operators of the warehouse.

Operators take and return DataFrames and never trigger an action unless
their docstring says so; I/O stays in ``admart.sources`` and ``admart.plans``.
"""
