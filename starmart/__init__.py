"""starmart: a road-traffic star-schema warehouse built on Spark DataFrames.

The package loads regional traffic count rows and a free-text weather report
log into a star schema (time, vehicles, authorities, roads, weather and facts),
attaches to every count the nearest weather report of its local authority, and
answers reports over the result.

Layout
------
``sources``    reading the input tables and the path-based warehouse tables
``functions``  column expressions (date parsing, weather line parsing, totals)
``operators``  general DataFrame operators (as-of and band joins, dense keys,
               top-per-group, pivots, runs of consecutive values)
``plans``      the warehouse jobs and the reports built from them
``streaming``  Structured Streaming versions of the weather log jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
