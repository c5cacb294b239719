"""Preparing text collections for language-model training.

Filters, near-duplicate detection, personal data, main text of web pages,
benchmark decontamination, token files and sequence packing, each as a Spark
job over tables of documents, pages or embeddings.  ``queries`` applies them to
a folder of tables; the other modules take and return DataFrames.
"""
