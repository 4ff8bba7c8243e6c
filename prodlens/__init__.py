"""prodlens: product-catalog and review analytics on Spark.

The package turns a crawler's product-metadata dump into validated catalog
tables (products, reviews, similar-product links, a category hierarchy) and
answers reporting, integrity, graph, approximate and learning questions over
them.  Every operator is a function from DataFrames to DataFrames; nothing
collects data to the driver.

Layout:
  sources/    readers and writers (catalog tables, raw dump text, CSV staging)
  functions/  column expressions (text trimming, category path parsing, orderings)
  operators/  relational operators over catalog DataFrames
  plans/      multi-step jobs (ingest, merge, staging round trip, dashboard)
  streaming/  Structured Streaming jobs
  jobs        one entry point per query, taking (spark, tables_dir)
"""
