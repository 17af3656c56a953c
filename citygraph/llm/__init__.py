"""Operators for preparing text corpora: filtering, extraction, scoring, deduplication, mixing,
packing, formatting and search. Each works on any DataFrame with the columns it names; the jobs over
a folder of tables are in :mod:`citygraph.llm.jobs`."""
