"""topiclens: Spark jobs for keyed-record topics.

The library reads a log of stored topic records (key, value, topic, partition,
offset, timestamp, headers) and runs the work a broker's client applications
do over it, expressed as DataFrame and Structured Streaming plans:

* running word counts over a text topic, published as a count changelog;
* unwrapping JSON envelopes (``{"header": {...}, "Body": [...]}``) into lines,
  rows or typed columns, with wrongly shaped messages set aside;
* publishing, scanning and auditing keyed records, consumer positions and lag;
* health reports over the log itself (gaps, late or retried records, hot keys).

Every function takes and returns DataFrames so that steps compose with
``DataFrame.transform``; the same stateless steps serve batch and streaming.
"""

from topiclens.session import configure, work_dir

__all__ = ["configure", "work_dir"]
