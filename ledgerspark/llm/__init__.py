"""Preparation of language-model training data: archives, sharding,
deduplication, decontamination, chat formatting, token counts, quality
rules, token files and byte-pair encoding. Every operator takes DataFrames
and explicit parameters; ``jobs`` applies them to the tables of a folder."""
