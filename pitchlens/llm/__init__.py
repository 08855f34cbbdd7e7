"""Operators that prepare text for training language models.

Each module holds one operator with its own interface, and the job that applies it to the
`documents` or `pages` table. Nothing outside this subpackage imports it.
"""
