"""marketlake: a Spark warehouse for raw market-data pulls.

Raw JSON responses from a market-data API are triaged, landed as JSON
envelopes, loaded into two raw ("bronze") tables, and turned into typed,
point-in-time tables: the newest profile per ticker, the newest bar per
symbol and day, a type 2 history of company profiles, and a fact table that
joins each bar to the profile valid on its date. Data-quality rules and
freshness checks grade the results.

Every job is a DataFrame plan; the modules are:

- ``marketlake.functions``: column expressions (stamps, JSON fields, strict casts).
- ``marketlake.operators``: generic DataFrame operators (latest row per key,
  type 2 history, point-in-time range join, quality rules).
- ``marketlake.sources``: landing area and raw-table readers and writers.
- ``marketlake.plans``: the models, audits, builds, refreshes and merges.
- ``marketlake.streaming``: the same models kept current from streams.
"""

__version__ = "0.1.0"
