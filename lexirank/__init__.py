"""lexirank: frequency-ranked inverted indexes built as Spark jobs.

Text (files or table rows) is lower-cased and split into words (maximal runs of
a-z); each word is counted per document; each word's documents are ranked by
count, most frequent first; the index is returned as DataFrames or written as
sorted, optionally sharded, text report files and count files.  Around that:
merging counts of separate batches and earlier runs, audits of input folders
and count files, a change feed of document revisions applied in place, corpus
statistics and sketches, Structured Streaming jobs that keep index tables
current, and a command line (``python -m lexirank``).
"""

__version__ = "0.1.0"
