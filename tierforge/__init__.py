"""tierforge: a bronze/silver/gold retail warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are typed into bronze tables, cleansed and versioned
into silver tables, and published as a star schema (two dimensions and one
fact) in gold. Reports and data-quality checks run on top and return
DataFrames. Every step is a reusable operator made of native Spark
expressions, so the same code runs on a laptop or on a cluster.

Modules
-------
``functions``  column-level cleansing rules (codes, text, dates, amounts)
``operators``  DataFrame operators (dedupe, ordered keys, joins, checks, profiles)
``sources``    table and CSV-feed I/O, the warehouse layout
``plans``      the warehouse itself: silver, gold, reports, checks, deliveries
``streaming``  Structured Streaming ingest of delivered sales lines
"""

__version__ = "0.1.0"
