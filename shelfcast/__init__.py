"""shelfcast: book-rating feature preparation, training, scoring and evaluation on Spark.

Every public function takes and returns Spark DataFrames (or a fitted MLlib model). Importing
the package runs nothing; sessions, paths and settings are always passed in by the caller.
"""

__version__ = "0.1.0"
