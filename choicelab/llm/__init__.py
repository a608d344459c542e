"""Corpus preparation for language-model training, as Spark jobs.

Operators take and return DataFrames: language and quality and toxicity scoring,
near-duplicate and repeated-passage detection, benchmark decontamination, mixing,
sharding, exact vector search and web archives.
"""
