"""Operators that prepare text collections for training language models.

Every operator takes a DataFrame and returns a DataFrame. Rows are dealt out
and gathered by Spark; inside a task, texts are handled as Arrow buffers with
numpy, a few megabytes at a time.
"""
