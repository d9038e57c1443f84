"""Preparing text corpora for language-model training: filtering, deduplication, mixing.

Every job takes DataFrames and returns DataFrames. Intermediate tables that cut
lineage are written below ``spark.checkpoint.dir`` so that a lost executor costs a
retry, not the job.
"""
