"""starsight: sales-warehouse analytics on Spark.

The package loads a retail star schema (customers, products, order lines),
cleans raw CSV extracts into typed tables, and computes the business
reports of a sales analytics workload -- KPIs, breakdowns, rankings, trends,
segments, customer and product reports, data-quality checks, basket
analysis and streaming views of the online order feed -- each as a
DataFrame job that Catalyst plans and the cluster runs.

Layout:
  sources    table schemas, readers, CSV extract parsing, warehouse refresh
  functions  reusable Column expressions (calendar months, fixed-point means)
  operators  the analytical operators, DataFrame in, DataFrame out
  plans      runnable jobs that bind operators to tables stored under a root
  streaming  Structured Streaming jobs over the order-line event feed
"""

__version__ = "0.1.0"
