"""rivulet: text and sensor-stream processing on Spark SQL and Structured Streaming.

The package is a set of plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``:

* ``rivulet.functions``  column expressions (tokenizers, reading parser, routes, time buckets)
* ``rivulet.operators``  batch operators (word counts, running aggregates, routing, windows,
                         clickstream, ad, login, order and web-log analytics)
* ``rivulet.streaming``  the same operators on streams: keyed state, file/Kafka/socket/custom
                         sources, exactly-once sinks and upserts
* ``rivulet.sources``    table and text readers
* ``rivulet.plans``      named end-to-end jobs, each a function of ``(spark, base_dir)``
"""

__version__ = "0.1.0"
