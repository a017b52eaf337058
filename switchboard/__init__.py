"""switchboard: call-centre analytics on Spark.

Raw call messages land from a message bus as JSON text. This package decodes and
validates them, works out call, queue and handling durations, flags disconnected,
repeated and anomalous calls, joins product data, aggregates calls over sliding
windows (totals, averages, repeat customers, top call reasons) and encodes the
results as bus messages or serving tables. The same DataFrame transforms run on
stored tables (batch) and on Structured Streaming.

Layout:
    functions/  column expressions (time-text parsing, message verdicts)
    operators/  DataFrame -> DataFrame transforms
    sources/    readers for the stored tables and the message bus
    plans/      ready-made jobs of the form (spark, tables_dir) -> DataFrame
    streaming/  Structured Streaming jobs and their sinks
"""

__version__ = "0.1.0"
