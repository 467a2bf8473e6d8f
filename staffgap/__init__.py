"""Workforce staffing analytics on Spark.

The package compares each store's actual staffing, in full-time equivalents
(FTE), with its authorized budget on a snapshot date. It cleans HR exports
(attendance roster, HR master, hire and termination records, leave register,
budget workbook, title grouping and FTE composition), joins them into a
person-level detail table, applies the per-person FTE rules and aggregates
per store. Every operator is a function from DataFrames to a DataFrame (or a
Column), so Catalyst can optimize the whole daily report as one plan.
"""

from staffgap.config import StaffingRules

__all__ = ["StaffingRules"]
