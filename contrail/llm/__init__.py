"""Preparing text corpora for language-model training: filtering, de-duplication,
tokenisation, packing and search, each as a Spark job over whole tables."""
