"""adtally: per-minute ad-inventory reporting on Spark.

Ad servers log report requests whose query string carries six advertising ids. Each request
becomes a JSON event on a message topic; the reporting job validates the events and counts them
per UTC minute along five of the ids (tag, channel, ad source, publisher channel and connection),
writing one report collection per id. This package expresses every step of that system, and the
audits around it, as Spark DataFrame jobs that run unchanged on batch replays and on
checkpointed Structured Streaming.

Layout:

- ``adtally.model``: the event fields, request parameters and report collections.
- ``adtally.sources``: readers for the topic export, request log, stored documents and the
  field map, plus stream sources.
- ``adtally.functions``: column expressions (JSON validation and encoding, query strings, time
  buckets).
- ``adtally.operators``: DataFrame -> DataFrame building blocks (validation, counts, rollups,
  sketches, audits).
- ``adtally.plans``: whole jobs over a folder of tables, one function per report.
- ``adtally.streaming``: the streaming reporting job, its clocks and its sinks.
"""

__version__ = "0.1.0"
