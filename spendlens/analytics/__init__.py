"""Analyses beyond the standard reports: campaigns, individual ads, waste, history and estimates.

Window functions here either select the top N rows per group, which Spark limits before the shuffle,
or run over a single ad's silver rows or per-period aggregates. Those partitions have at most one
row per calendar day, regardless of how many records an ad or campaign has.
"""
