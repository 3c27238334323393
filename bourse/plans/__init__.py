"""The jobs. Each public job takes ``(spark, base_dir)`` -- the folder holding the
feed tables -- plus optional parameters, and returns a DataFrame."""
