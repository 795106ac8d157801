"""reelflow: behavioural-data, recommendation and feature jobs for a video platform, built on Spark.

Subpackages:

* ``sources``   - readers and writers: delimited text, day-partitioned logs, rating files,
                  counter cells, LibSVM and TFRecord.
* ``functions`` - column expressions: Unicode digit checks, log times, day keys, JSON, codecs.
* ``operators`` - DataFrame -> DataFrame operators: joins (plain and skew-resistant), aggregations,
                  ordering, sampling, features, basket mining, classification, PageRank and
                  item-based recommendation.
* ``streaming`` - Structured Streaming jobs with keyed state.
* ``plans``     - the named jobs, each bound to its input tables.
"""

__version__ = "0.1.0"
