"""kasztel: catalogues of castles, manors and heritage places on Apache Spark.

The library turns captured web pages of three heritage catalogues into typed
point layers, reads stored GeoJSON layers and a large places dataset, and
merges, deduplicates and enriches the layers by distance on the WGS84
ellipsoid. Every step is a DataFrame transformation; geometry is plain
``lon``/``lat`` double columns so Catalyst can prune, push down and compile it.

Subpackages:

* ``sources``    readers for the raw tables and stored layers, and sinks.
* ``functions``  Column-level helpers: distance, WKB, text cleaning, codes,
                 and the small HTML tree builder used inside Arrow batches.
* ``operators``  reusable DataFrame operators: distance and nearest joins,
                 point-in-area tests, deduplication, connected components,
                 page extraction.
* ``plans``      the jobs, one function per job taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the capture-driven jobs.
"""

__version__ = "0.1.0"
