"""Data sources and sinks: landing directories, the warehouse, exports and databases."""
