"""agentlens: telemetry analytics for AI agents on Spark.

The package turns agent telemetry (trace spans, guardrail scan requests,
host boundary events, watchdog signals and containment logs) into tables
with DataFrame jobs:

- ``sources``: explicit schemas and readers for the input tables, and the
  storage locations that jobs write to.
- ``functions``: column expressions and rule constants shared by operators.
- ``operators``: DataFrame-to-DataFrame operators, one per analysis.
- ``plans``: jobs of ``(spark, data_dir)`` that read the input tables, run
  operators and, where the job stores a table, write and read it back.
- ``streaming``: Structured Streaming forms of the ingest, rollup,
  guardrail, boundary and containment jobs.
"""

__version__ = "0.1.0"
