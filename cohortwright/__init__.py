"""Cohort and feature tables on Spark.

cohortwright turns event-level tables (a patient spine plus admissions,
measurements, diagnoses, medications and long-form lab results) into one
analysis-ready row per entity.  Every operator is a plain function from
DataFrame to DataFrame (or an aggregate Column), so Catalyst plans the whole
job and nothing is collected to the Spark driver.

Packages:

* ``sources``   - readers and writers (Parquet, CSV, Arrow IPC, JDBC, keyed tables)
* ``functions`` - column expressions: date parsing, flags, code lists, recodes
* ``operators`` - table operators: reductions, pivots, joins, cleaning, audits
* ``plans``     - declarative table and cohort specifications, checkpoints, jobs
* ``streaming`` - Structured Streaming versions of the reductions
"""

__version__ = "0.1.0"
