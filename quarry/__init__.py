"""quarry: review marts, matrix algebra, crawl indexing, search and link ranking on PySpark.

Every public function takes and returns DataFrames (or takes a SparkSession and the folder
holding the input tables). Spark plans and executes all of the work; Python code inside tasks
is limited to small per-row helpers (CSV records of an export file, HTML of one page).
"""

__all__ = ["session"]
