"""Iterative graph algorithms on the country trade network.

Spark first aggregates trade records into links, whose count depends on the number of countries and products
rather than the size of the trade table. If each year's network fits in one task, the years are processed in
parallel with NumPy, which takes milliseconds per iteration. For larger networks, centrality and complexity fall
back to iterative joins that give the same result. Community detection and balancing have no fallback and raise
an error above their size limits, which far exceed the number of real countries.
"""

MAX_LINKS_PER_TASK = 2_000_000
