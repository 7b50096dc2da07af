"""Entry points for all jobs and analyses.

Each takes `(spark, data_dir)` and returns a DataFrame. Configurable queries also take `settings`.
Jobs that write tables take a `target` directory, which defaults to a new directory in shared
scratch space, and return what they wrote. `data_dir` is never modified unless it is the `target`.
"""
