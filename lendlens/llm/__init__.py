"""Training-text operators: deduplication, language, tokens, packing, shards and archives.

Every operator takes and returns DataFrames.  ``queries`` applies each one to
a folder of tables; ``corpus_pipeline.py`` at the top of the repository chains
four of them.
"""
