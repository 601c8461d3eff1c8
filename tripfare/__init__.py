"""Trip analytics and fare modelling on Apache Spark.

The package turns raw yellow-taxi trip records into cleaned, zone-enriched
tables, demand and payment reports, linear fare models trained with Spark ML,
and batch or streaming price outputs.  Every function maps DataFrames to
DataFrames (or runs a Spark job over a data folder); nothing is collected to
the Spark driver except fitted model parameters.

Layout:

* ``tripfare.sources``   - declared schemas, readers and writers of trips,
  zones, messages and quote requests.
* ``tripfare.functions`` - column expressions (calendar, payment labels) and
  their SQL-callable forms.
* ``tripfare.operators`` - cleaning profiles, zone enrichment, reports,
  approximate statistics, audits and deterministic splits.
* ``tripfare.ml``        - feature preparation, regressions, tuning, pricing.
* ``tripfare.streaming`` - the trip feed: publish, read, decode, price, sink.
* ``tripfare.plans``     - runnable jobs over a folder of trip tables.
"""

__version__ = "0.2.0"
