"""citygraph: a multilingual city gazetteer built, merged, audited and exported with Spark.

The library is a set of plain functions over DataFrames:

* ``citygraph.functions``  column expressions (entity ids, Unicode strip, point and number parsing)
* ``citygraph.sources``    table readers with declared schemas, saved replies, JSON documents and
                           the versioned snapshot store
* ``citygraph.operators``  DataFrame -> DataFrame operators (extraction, merge, reports, audits)
* ``citygraph.plans``      end-to-end jobs that read a folder of tables and return one DataFrame
* ``citygraph.streaming``  Structured Streaming versions of the extract and its reports
"""

__version__ = "0.1.0"
