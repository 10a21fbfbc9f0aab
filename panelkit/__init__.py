"""panelkit: Spark jobs for regional monthly housing panels.

The library turns landed source tables (a wide home value table, spreadsheet
rows, survey API payloads and zipped survey extracts) into a monthly panel by
census division, attaches annual features, and compares regression models on a
chronological split. Every step is a DataFrame transformation that Spark plans,
partitions and shuffles; only small, bounded results (vocabularies, a cut-off
date, scaler constants, model weights) ever reach the Spark driver.

Sub-packages:

* ``functions`` -- column expressions (number parsing, dates, labels, CSV lines)
* ``sources``   -- readers for the landed tables and files
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
* ``plans``     -- the named jobs, each a function of ``(spark, source_dir)``
* ``streaming`` -- incremental versions of the annual feature jobs
"""

__version__ = "0.1.0"
