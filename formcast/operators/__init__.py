"""DataFrame -> DataFrame operators: schedules, ingestion, features, standings, scenarios."""
