"""netkpi: telecom network-performance analytics on Spark.

The package turns raw interface samples, vendor radio counters, inventory
snapshots, latency probes and a nested 5G session feed into clean tables,
per-cell KPIs, multi-level peak-bandwidth and access reports, and inventory
change sets.  Everything is expressed with the DataFrame API so Catalyst can
push filters into the Parquet scans, prune columns and plan the shuffles.

Layout:

* ``sources``    readers, writers, schemas and file manifests
* ``functions``  ``Column`` expressions (parsing, patterns, keys, formulas)
* ``operators``  reusable ``DataFrame -> DataFrame`` building blocks
* ``plans``      the end-to-end jobs, one function per published table
* ``streaming``  the session-feed streaming ingest
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
