"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

The operators take a DataFrame with an integer `doc_id` and a string `text`, and all handle edge
cases the same way:

- Null text is treated as an empty string.
- Rows with a null id are dropped, because no result could reference them.
- Other columns are ignored, regardless of name. Functions that return the documents themselves
  pass those columns through unchanged.
- Empty input produces an empty result with the usual schema.
- Each text is processed in full. Task memory scales with the longest text, not the corpus size.

Each operator documents how it handles ties and duplicate ids.
"""
