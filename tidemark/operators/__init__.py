"""DataFrame-to-DataFrame operators over the order tables.

``changelog``
    current state of orders from the change log, and the log's own reports.
``lines``
    cleaning, enrichment and de-duplication of order lines.
``revenue``
    the gold fact and the revenue reports built on it.
``customers``
    customer-level summaries and cohorts.
``quality``
    data-quality profiles, checks and model assertions.
``approx``
    sketch-based estimates for history-wide reports.
``learning``
    models trained on the clean tables.

Where a query's result can be stated in SQL, the module carries that SQL as a
top-level constant (suffix ``_SQL``) written for DuckDB over the raw tables
registered as views; the tests run it beside the Spark job and compare.
"""
