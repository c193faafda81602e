"""kudos: engagement and rating analytics as Spark DataFrame jobs.

The package is organised by role:

* ``kudos.functions`` - column expressions (impact score, local clock parts,
  CSV field splitting and strict number validation).
* ``kudos.sources`` - readers for typed tables and landed text lines, and the
  parsers that turn lines into typed rows plus a quarantine of bad lines.
* ``kudos.operators`` - DataFrame -> DataFrame operators (aggregations,
  rankings, graphs, sketches, models).
* ``kudos.plans`` - runnable jobs: ``(spark, folder) -> DataFrame`` entry
  points over a folder of tables, and the text-report jobs.
* ``kudos.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
