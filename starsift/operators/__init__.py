"""DataFrame transformations that neither read input paths nor manage a SparkSession."""
