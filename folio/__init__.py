"""folio: Spark jobs for a book-catalogue lake.

Raw API records (books, authors, reviews, genres) land as files; folio cleans and
deduplicates them into silver tables, keeps a current view of every entity, audits
their quality, models a gold star schema and answers the dashboard's ranking,
search, distribution and trend questions.  Every job is a DataFrame plan that
Spark optimises and distributes; nothing is gathered on the driver.

Sub-packages:

* ``functions`` -- Column-level building blocks (parsing, text, ISBN, JSON).
* ``sources``   -- readers and writers: record tables, API responses, bronze
  envelopes, silver and gold Parquet.
* ``operators`` -- DataFrame -> DataFrame transformations.
* ``plans``     -- end-to-end jobs over a folder of tables, one per question.
* ``streaming`` -- Structured Streaming jobs that keep tables current as files land.
"""

__version__ = "0.1.0"
