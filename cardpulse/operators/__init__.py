"""Feature, encoding, text, evaluation and run-log operators (DataFrame -> DataFrame)."""
