"""carelake: turn insurance claims deliveries into research-ready tables with Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators:

* ``carelake.sources``   reading deliveries (fixed width, CSV, Parquet), code sheets, terminology files
                         and writing versioned outputs, ledgers and reports.
* ``carelake.functions`` column expressions shared by the operators: code formats, keyed hashes,
                         month arithmetic, dense numbering.
* ``carelake.operators`` the table transformations: de-identification, claims to facts, dimensions,
                         terminology, Common Data Model tables, enrollment, linkage, cohorts, quality reports.
* ``carelake.plans``     jobs that wire operators to a folder of tables; each takes ``(spark, source_dir)``.
* ``carelake.streaming`` intake of delivery year files as they land, exactly once (Structured Streaming).
"""

__version__ = "0.1.0"
