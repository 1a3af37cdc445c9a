"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and one
``run_*(spark, folder)`` query over a folder of tables. Nothing outside this
package imports it.
"""
