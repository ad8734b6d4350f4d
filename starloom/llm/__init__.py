"""Corpus preparation for language models: filtering, de-duplication, cleaning,
mixing and packing of text, as Spark jobs over plain DataFrames."""
