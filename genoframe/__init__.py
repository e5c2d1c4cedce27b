"""genoframe: cohort-scale tumor-variant and gene-model analytics on Spark.

The library turns the raw lines of annotated VCF files, GTF gene models and
tab-separated field extracts into typed DataFrames, organises variants by
sample and gene, writes the results as tables or nested documents, and
summarises cohorts and feature lengths.  Every step is a DataFrame
transformation built from Spark SQL expressions, so Catalyst plans it and the
work runs in executors.

Layout:

* ``sources``   - reading line tables or text directories; readers and writers.
* ``functions`` - column-expression helpers (strict number parsing, key/value
  lookups, raw text presentation).
* ``operators`` - DataFrame -> DataFrame building blocks (VCF, GTF, rollups,
  cohort analyses, intervals, sketches, graphs, models).
* ``plans``     - end-to-end jobs and the per-table query functions that read a
  data folder and return a DataFrame.
* ``streaming`` - incremental ingest jobs on Structured Streaming.
"""

__version__ = "0.1.0"
