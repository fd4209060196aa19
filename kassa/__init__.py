"""kassa: receipt analytics on Spark.

Cash boxes send receipts (sales, refunds and rollbacks) as JSON messages. This
package turns those messages, their raw archive and the flat point-of-sale
tables behind them into revenue and VAT reports, as daily batch views, as a
windowed Structured Streaming speed layer, and as a serving layer that merges
the two.

Layout:

- ``functions``  column expressions: money, VAT, ISO dates, JSON codec.
- ``sources``    readers for the project's tables, the topic, the staged
                 archive and staged CSV files.
- ``operators``  DataFrame-to-DataFrame steps: validation, revenue,
                 deduplication, assembly of nested receipts, audits, reports.
- ``plans``      the jobs: each takes ``(spark, tables_root)`` and returns a
                 DataFrame, writing Parquet where the job owns an output.
- ``streaming``  the speed layer and the other streaming jobs.
"""

__version__ = "0.1.0"
