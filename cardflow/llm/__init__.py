"""Text-corpus preparation on Spark: quality models, near-duplicate and
repeated-passage removal, personal-data spans, source mixing, language-model
scores, page text extraction, nearest neighbours and sequence packing.

Every operator takes DataFrames and column names; ``queries`` applies each one
to the corpus tables of a folder.
"""
