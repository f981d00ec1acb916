"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it, so it can be left out of a deployment.
"""
