"""ledgerlens: audit sales ledgers at scale with Spark.

The library checks every ledger record against weighted anomaly rules, grades
the findings by severity, separates suspect records from clean ones, builds
KPI, region, month and product reports, reconciles delivered ledger files
against the typed ledger, and keeps all of it up to date from a stream of
deliveries.  Every operator is a ``DataFrame -> DataFrame`` transformation
built from Spark's own expressions, so Catalyst prunes, pushes down and
pipelines the work; money stays in exact decimals throughout.

Sub-packages:

* ``functions`` - column expressions: rules, scoring, feed parsing, display text.
* ``sources``   - reading and writing ledgers, feeds, CSV and catalog tables.
* ``operators`` - the audit and every report, reconciliation and quality check.
* ``plans``     - end-to-end jobs and the per-query entry points over a data folder.
* ``streaming`` - Structured Streaming versions of ingest, audit and the KPIs.
"""

__version__ = "0.1.0"
