"""Preparation of training text: filters, deduplication, scoring and tokenisation
of document tables. Each module holds one operator with a general interface;
``reports`` applies them to a folder of tables.
"""
