"""Prepare text for LLM training: extract, score, deduplicate, decontaminate, mix and tokenize.

Operators take DataFrames with `doc_id` and `text`, and read no other column. Reporting operators
return only their own columns and filters preserve the input schema, so extra columns never cause
name collisions. Null text is treated as an empty string, and input text is never truncated.
"""
