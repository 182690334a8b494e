"""Operators that prepare text corpora for training language models."""

from marketstar.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)
