"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a corpus folder. Nothing outside this
subpackage imports it.
"""
