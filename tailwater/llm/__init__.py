"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Operators read only the columns they specify, so other columns can have any name. Null text is
treated as an empty string, and empty input produces empty output. Text is never truncated: tasks
process batches of about 1 MB, or a single text if it exceeds that size.
"""
