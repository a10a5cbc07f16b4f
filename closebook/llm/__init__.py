"""Operators that prepare web pages and documents as training data for language models.

All operators follow these conventions. See each operator's docstring for details.

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Reports have one row per input row, including duplicate rows and rows with null or duplicate ids.
  An empty input produces an empty report.
- Operators read only their documented columns, so other columns may have any name. Filters pass
  those columns through unchanged.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
