"""Streaming jobs that incrementally update stored tables as transaction files arrive.

Each job takes `(spark, source, output, schedule)`. By default it processes all available files and returns
the table; rerun it with the same `output` to process new files. No job sets a watermark, so late rows are
never dropped. Static tables are read at the start of a run.

Aggregates with one small row per address are kept in Spark's state store. State that grows with the number
of transactions (seen rows, seen wallets, past activity) is kept in Parquet tables, from which each
micro-batch reads only the columns and the partitions (months or hash buckets) that it needs.
"""
