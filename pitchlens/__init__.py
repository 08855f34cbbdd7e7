"""pitchlens: whiff-skill analytics on pitch-tracking data, written as Spark jobs.

The package turns raw pitch extracts into a deduplicated pitch history, labels
each pitch as a swing or take and a whiff or contact, derives location, game-state
and flight features, clusters every pitcher's pitch types, trains and calibrates
whiff models, and ranks pitchers and batters by how far their actual whiff rate
differs from the model's expectation.

Layout:
  sources    reading tables and raw extracts, deduplicating and extending history
  functions  column expressions (labels, features, names, tiers)
  operators  reusable DataFrame operators (skill aggregates, rankings, metrics,
             clustering, models, dimensions, quality checks)
  plans      the jobs: each takes (spark, tables_dir) and returns a DataFrame
  streaming  the streaming history ingestion
"""

__all__ = ["config"]
