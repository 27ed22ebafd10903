"""martkit: data-mart building and product clustering as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (text splitting, number parsing, rounding).
- ``sources``: file scans and sinks, and path-based keyed tables with upserts.
- ``operators``: schema-generic ``DataFrame -> DataFrame`` steps (cleaning,
  frequency tables, dense numbering, encoders, feature scaling, k-means).
- ``plans``: the product jobs composed from operators; each takes a session and
  the folder that holds the input tables.
- ``streaming``: Structured Streaming jobs over the product change feed.
"""

__version__ = "0.1.0"
