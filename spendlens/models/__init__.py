"""Statistical models of ad performance.

Every pass over the data runs in Spark. Only a few parameters or a fixed-size summary are collected
to the driver, and every model is deterministic regardless of input order or partitioning.
"""
