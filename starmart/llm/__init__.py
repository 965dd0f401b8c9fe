"""Jobs that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of an input folder. Nothing else in the
library imports this package.
"""
