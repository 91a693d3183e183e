"""Statistical models, each fitted on notice aggregates computed in Spark."""
