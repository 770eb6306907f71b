"""Data quality reports on invalid inputs and on rows the pipeline would drop or duplicate."""
