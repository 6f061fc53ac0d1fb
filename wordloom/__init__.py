"""wordloom: corpus statistics and passenger-table analytics as Spark DataFrame jobs.

The package is organised by role:

* ``functions`` - column expressions: tokenisation rules, token classes, name parsing.
* ``sources``   - readers and writers: Parquet tables, text-file corpora, count files, CSV.
* ``operators`` - lazy ``DataFrame -> DataFrame`` transformations (counting, pairing,
  ranking, reconciliation, sketches, a survival model).
* ``plans``     - end-to-end jobs that read a folder of tables and run the operators.
* ``streaming`` - Structured Streaming forms of the corpus and table jobs.
"""

__version__ = "0.1.0"
