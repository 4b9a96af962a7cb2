"""Text-corpus operators for preparing language-model training data.

Every operator takes a ``documents`` DataFrame with at least ``doc_id`` and ``text`` and reads only the
columns it names, so extra columns never clash. Each module also holds a query ``name(spark, root)``
over a folder of stored tables.
"""
