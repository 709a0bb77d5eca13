"""Training-data operations on text, conversations and embeddings.

The operators take and return DataFrames; ``queries`` applies them to whole
tables. Functions that run in Python workers are imported there by name; the
package's modules are sent to the executors before the first of them runs.
"""
