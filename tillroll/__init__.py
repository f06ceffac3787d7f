"""tillroll: retail analytics over order and order-line tables, built on Spark.

Layers:

* ``tillroll.sources``   typed readers for the order, order-line and monthly spend tables;
* ``tillroll.functions`` column expressions and the tenant / period / placeholder scope rules;
* ``tillroll.operators`` DataFrame-to-DataFrame analytics (segmentation, products,
  market baskets, marketing trends, finance KPIs, profiling);
* ``tillroll.plans``     batch jobs that read tables, run one report and write its result;
* ``tillroll.streaming`` Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
