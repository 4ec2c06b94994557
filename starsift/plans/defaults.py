"""Default parameters for the built-in queries."""

from datetime import date

REPORT_YEAR = 2017
TOP = 10
TOP_PHRASES = 100
TOP_KEYWORDS = 5
SEARCHES = ("rude staff", "Friendly, quick service!", "the overpriced pizza", "place")
# Review count that must be exceeded for a business to count as busy or a word as common.
BUSY_THRESHOLD = 10
NUM_PARTITIONS = 12
PARTITION_COUNTS = (12, 64, 200, 1000)
LENGTH_PERCENTILES = (25, 50, 75, 90, 99)
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
CORE_MIN_DEGREE = 5
FIRST_TEST_YEAR = 2019
BATCH_CUTOFFS = (date(2018, 1, 1), date(2019, 1, 1))
# Cap the micro-batch size when a stream has a backlog, to limit reprocessing after a restart.
BATCH_BYTES_PER_CORE = 256 << 20
