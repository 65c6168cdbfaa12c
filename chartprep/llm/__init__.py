"""Preparing text corpora for language-model training: filters, de-duplication, mixing, archives.

Each module holds one operator as functions from ``DataFrame`` to ``DataFrame``; ``jobs`` applies
them to whole tables.  Nothing else in the library imports this subpackage.
"""
