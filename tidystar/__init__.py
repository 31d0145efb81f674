"""tidystar: clean messy tabular extracts and load them into a star schema with Spark.

The package is organised by role:

* ``tidystar.functions``  column expressions (text, parsing, keys) that stay inside the JVM;
* ``tidystar.sources``    CSV, parquet-warehouse and JDBC readers and writers;
* ``tidystar.operators``  DataFrame-to-DataFrame operators (profiling, cleaning, validation,
  dimensions, slowly changing history, facts, analytics);
* ``tidystar.plans``      end-to-end jobs that compose the operators (customer cleaning, ticket
  cleaning, warehouse loading);
* ``tidystar.streaming``  Structured Streaming variants of the ticket jobs;
* ``tidystar.jobs``       one function per named job, taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
