"""Default parameters of the jobs."""

# Default report window, epoch seconds, both ends included: 2026-03-02 00:00 to 2026-03-09 00:00 UTC.
DEFAULT_START = 1772409600
DEFAULT_END = 1773014400
# Second window of the window comparison: the following week.
NEXT_START = 1773014400
NEXT_END = 1773619200
# Customers of the example list breakdown.
DEFAULT_CUSTOMER_IDS = (900001, 900038, 42)
TOP_N = 5
TOP_K = 3
