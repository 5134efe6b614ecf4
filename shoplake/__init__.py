"""shoplake: Spark jobs for a web shop's event lake.

Raw event files land as JSON Lines; the jobs deduplicate, type and validate
them into a date-partitioned silver table with a quarantine for rejects, and
derive session, product-day and daily business metrics plus shopper and
data-quality reports. Everything is DataFrame code over built-in functions,
so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
