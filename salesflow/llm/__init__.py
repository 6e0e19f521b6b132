"""Operators that prepare text corpora for training language models.

A documents table has an integer ``doc_id`` and a ``text`` column; some operators also read ``lang`` or
``source``. Unless an operator documents otherwise:

- Null text is treated as empty, text is never truncated on read, and empty input gives empty output.
- Null is a valid ID, language or source, and sorts last.
- Duplicate rows produce identical results.
- Output columns overwrite input columns of the same name; all other columns pass through.
"""

from salesflow.session import register_module_by_value

register_module_by_value(__name__)
