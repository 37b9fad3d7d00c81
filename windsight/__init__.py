"""windsight: predictive maintenance and anomaly detection for wind-turbine
sensor readings, built on Spark DataFrames and MLlib.

The package is organised by role:

* ``sources``   - reading the readings, scoring-log and registry tables, and
                  exporting or re-reading headered CSV results.
* ``functions`` - column expressions shared by the operators (label parsing,
                  feature selection, threshold grids, rounding, messages).
* ``operators`` - DataFrame -> DataFrame building blocks: scoring-log
                  curation, curves and areas, threshold sweeps and picks,
                  alerts, sampling, classifiers and anomaly detectors.
* ``plans``     - whole jobs that read tables from a folder and compose the
                  operators (one function per job, taking ``(spark, data_dir)``).
* ``streaming`` - Structured Streaming versions of ingest, scoring and alerting.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
