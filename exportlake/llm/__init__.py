"""Text corpus preprocessing for language model training.

Document operators read only `doc_id` (an integer) and `text` unless documented otherwise, so inputs
may have additional columns with any name. Filters pass all columns through unchanged; other
operators return only their documented columns.
"""
