"""Operators that prepare text corpora for language-model training, each a Spark job over whole tables."""
