"""orderlake: a Spark-native lakehouse for marketplace order events.

Order events arrive as keyed JSON records.  They land raw in Bronze, are
checked against the event contract, deduplicated and cleaned into Silver,
and become a Gold star schema (an order fact, seller and product
dimensions and a daily seller rollup) that feeds reports, warehouse loads
and ad-hoc Spark SQL.

Layout:
    functions/  column expressions (time parsing, exact money, JSON types)
    sources/    table readers and writers, the event stream, the warehouse
    operators/  DataFrame -> DataFrame operators (Silver, Gold, reports, ...)
    plans/      runnable jobs that take (spark, data_dir)
    streaming/  Structured Streaming ingest and stateful jobs
"""

__version__ = "0.1.0"
