"""terratitle: land-title planning analytics on Spark.

From GIS overlays (wells, units, parcels), drilling schedules and CRM records
(parcels, mineral tracts, ownership rights, title orders, staff, budget
forecasts) the library works out which parcels each planned well touches,
what title research each parcel needs, what it costs under several ordering
policies, when each ownership review is due and how many analysts the work
needs.

Layout:

* ``sources``    - declared input schemas, table loading, ingest and link checks
* ``functions``  - Column expressions: text cleaning, parcel ids, geography, lookups
* ``operators``  - DataFrame-to-DataFrame building blocks per domain
* ``plans``      - the reports, and one ``(spark, tables_dir)`` job per query
* ``streaming``  - Structured Streaming jobs over the growing tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
