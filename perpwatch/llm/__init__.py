"""Text-corpus operators: deduplication, filtering, scoring and mixing of training documents.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any other columns)
and reads only the columns it names, so extra columns never clash with its own.
"""

import sys

from perpwatch.session import ship_by_value

ship_by_value(sys.modules[__name__])
