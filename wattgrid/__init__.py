"""wattgrid: Spark jobs for electricity production, price and capacity data.

Landed API responses are validated and unnested into staged rows, staged rows
are deduplicated and merged into current tables, and marts and reports are
derived from those, all as DataFrame plans that Spark partitions and shuffles.
"""

__version__ = "0.1.0"
