"""Statistical models fitted on historical fleet data."""
