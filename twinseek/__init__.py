"""twinseek: duplicate and similar question search on Apache Spark.

The library turns a question export into a TF-IDF index stored as Parquet
tables, narrows candidates by tags or by each question's heaviest terms, and
ranks stored questions by cosine similarity, for a table of requests or
continuously with Structured Streaming. Every step is a DataFrame plan, so
Catalyst and adaptive execution decide the physical strategy.
"""

__version__ = "0.1.0"
