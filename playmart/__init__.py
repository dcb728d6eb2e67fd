"""playmart: a music-listening warehouse built from Spark DataFrame jobs.

The package loads an app's activity log and song catalog into typed staging
tables, builds a star schema of song plays (one fact, four dimensions) and
runs reports and analyses over it. Every job is a declarative DataFrame plan,
so Catalyst prunes columns, pushes filters to the scans and picks join
strategies, and the work spreads over however many executors the cluster has.

Sub-packages:

- ``functions``: column expressions (typing of raw values, calendar parts,
  text normalisation, location and user-agent parsing).
- ``sources``: readers for the input tables and the strict JSON loaders.
- ``operators``: DataFrame-to-DataFrame building blocks and analyses.
- ``plans``: the stored warehouse (tables, loads, refresh jobs, reports).
- ``streaming``: Structured Streaming versions of the ingestion and the
  event-time reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
