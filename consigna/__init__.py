"""Seller analytics on Spark.

``consigna`` computes the data work of a business that sells on consignment through an online
marketplace: it loads stock, order, sale and settlement feeds, and builds profit and loss, per-sale
margins, catalogue repricing, purchase plans, consignment balances, commission statements, trend
pivots and table audits as lazy ``DataFrame -> DataFrame`` functions.

Layout:

* ``consigna.sources``   -- declared schemas, table readers, feed loaders and idempotent sinks
* ``consigna.functions`` -- column expressions: business constants, pricing formulas, labels
* ``consigna.operators`` -- reusable relational steps: de-duplication, periods, costs, stock, trees
* ``consigna.plans``     -- the reports and document builders, each a function of DataFrames
* ``consigna.streaming`` -- Structured Streaming jobs that keep stored tables current
"""

__version__ = "0.1.0"
