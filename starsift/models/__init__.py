"""Models trained on reviews with DataFrame aggregations and Spark ML."""
