"""Preparation of text corpora for training language models.

Each module holds one operator that works on any DataFrame with a text column;
:mod:`earlyalert.llm.jobs` applies them to a folder of tables.
"""
