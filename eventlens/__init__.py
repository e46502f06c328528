"""eventlens: user-behaviour analytics over event logs on Apache Spark.

The package answers the classic questions asked of shop, ad, login, order and
sensor event logs -- hot pages, page views and unique visitors per hour,
marketing funnels, click fraud, login attacks, unpaid orders and warming
sensors -- as plain DataFrame transformations that run unchanged on a laptop
or a large cluster, in batch or as Structured Streaming queries.

Layout:

* ``functions``  column expressions shared by all jobs (time, text, numbers)
* ``sources``    readers for typed feeds and raw landed lines, and table sinks
* ``operators``  DataFrame -> DataFrame building blocks (windows, ranking,
                 detectors, order matching, lateness checks)
* ``plans``      the batch jobs: read input locations, run operators, write
                 labelled output tables
* ``streaming``  the same jobs as resumable Structured Streaming queries
"""

__version__ = "0.1.0"
