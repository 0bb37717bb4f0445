"""The library's jobs and reports, configured for a retail dataset.

Every public function takes a Spark session and the data directory, and returns its result as a
DataFrame. Jobs never modify that directory: they work on their own copies of the targets, under
the session's `spark.checkpoint.dir`.
"""
