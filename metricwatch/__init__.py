"""metricwatch: server-metric anomaly detection and model monitoring on Spark.

The package is organised by layer:

* ``functions`` - Column expressions (parsing rules, the rule-based scorer, PSI terms).
* ``sources``   - readers and writers for the landed tables, logs, reports and JDBC.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (quality checks, cleaning,
  rolling features, drift, parity, telemetry, alerting, the isolation forest).
* ``plans``     - end-to-end jobs that read a data folder and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the online jobs.
"""

__version__ = "0.1.0"
