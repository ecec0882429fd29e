"""The analyses, each a pure function from input DataFrames to a result DataFrame."""
