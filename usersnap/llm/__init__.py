"""Preparing text corpora for language-model training, as Spark jobs.

Near and exact deduplication, language identification, benchmark
decontamination, personal data, secrets, main text of web pages, repeated
passages and byte strings, misspelt words, conversations that start alike,
toxicity and packing into training sequences.
"""
