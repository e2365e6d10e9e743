"""Preparing crawled text as training data for language models.

Every operator takes DataFrames and returns DataFrames; `jobs` applies them to
the tables of a data folder, and `corpus_pipeline.py` chains them.
"""
