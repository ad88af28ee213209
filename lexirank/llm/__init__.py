"""Jobs that prepare text for training language models.

Near-duplicate removal, language identification, quotation linking, personal
data and secret detection, benchmark decontamination, likelihood scoring,
sequence packing, URL rules and nearest-neighbour search.  Each module holds
one operator that takes and returns DataFrames; :mod:`lexirank.llm.queries`
applies them to a folder of Parquet tables.
"""
