"""Row-by-row reference implementations of the jobs in plain Python, used by tests to verify Spark's results."""
