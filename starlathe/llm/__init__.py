"""Operators for preparing text corpora and vector tables: tokenising, deduplication, scoring,
privacy, packing and vector search.  Each module holds one operator with its own interface;
:mod:`starlathe.llm.reports` applies them to the standard tables."""
