"""Preparing text corpora for language-model training, on Spark.

Quality rules, near-duplicate joins, benchmark decontamination, source mixing,
sharding, token counts, token files, WARC archives, language identification
and chat formatting. Each module holds one operator; ``queries`` applies them
to a folder of tables.
"""
