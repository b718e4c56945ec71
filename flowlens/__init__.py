"""flowlens: failure reporting over time-bucketed network flow counts, on Spark.

Given a fact table of 15-minute flow counts and lookups for accounts, drop
reasons and regions, the jobs rank customers in a time window, compute their
failure rates, attribute failures to causes with configurable rules and build
the on-call report, plus the data-hygiene, time-series and streaming jobs
around them. Every job is a DataFrame plan; see README.md.
"""

__version__ = "0.1.0"
