"""roadlens: Spark-native cleaning, curation and analysis of geolocated road accident records.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column`` helpers:

* ``roadlens.functions``  -- column expressions (null tokens, number parsing, time and code
  normalisation, CSV and JSON field decoding);
* ``roadlens.sources``    -- readers and writers (yearly source lines, CSV, raw and curated Parquet,
  message topics, SQL catalog registration);
* ``roadlens.operators``  -- imputation, profiling, analytics, sketches, search documents, ML;
* ``roadlens.streaming``  -- Structured Streaming ingest and stateful stream reports;
* ``roadlens.plans``      -- end-to-end jobs composed from the above, one function per report.
"""

__version__ = "0.1.0"
