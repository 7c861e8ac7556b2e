"""Corpus preparation for language model training: scoring, scanning, deduplication, formatting and packing.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string;
- every input row produces an output row, including duplicates and rows with a null id;
- empty input produces empty output;
- extra columns don't affect results, regardless of their names. Reports omit them and filters pass them through.
"""
