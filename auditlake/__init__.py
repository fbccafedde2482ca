"""auditlake: Spark-native loading, cleaning and reporting for an internal-audit warehouse.

The package is organised by the kind of work:

* ``functions`` - column expressions (date text, CJK stripping, division codes, flags).
* ``sources``   - reading source tables, staging, JDBC extract, CSV feeds and safe publishing.
* ``operators`` - DataFrame-in, DataFrame-out building blocks (hierarchies, checks, reports).
* ``plans``     - the jobs a team schedules: reload, dimension rebuild, dashboards, checks,
                  account sync; each registered job takes ``(spark, source_dir)``.
* ``streaming`` - Structured Streaming variants of the incremental jobs.
"""

__version__ = "0.1.0"
