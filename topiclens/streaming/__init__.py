"""Structured Streaming jobs over topics stored as Parquet folders.

Sources are file streams of the record schema; a deployment with Spark's
Kafka connector can pass ``spark.readStream.format("kafka")`` rows instead,
since the jobs only use the record columns. State lives in the checkpoint
(RocksDB state store), so a job stopped and restarted on the same checkpoint
continues where it stopped.
"""
