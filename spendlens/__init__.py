"""Advertising performance analytics on PySpark for finding ads that spend without results.

Raw ad-day records land in a bronze table, are cleaned into a silver table with KPIs and a
non-performing flag, and are aggregated into gold reports. See README.md for an overview.
"""

__version__ = "0.1.0"
