"""Operators for preparing language-model training data.

Every module holds one operator with its own general interface, followed by a
job ``(spark, folder) -> DataFrame`` that applies it to the landed tables.
``words``, ``arrays`` and ``containment`` are what several operators share: word
splitting over Arrow buffers, sorted hash tables in the shared folder, and the
search for short texts inside long ones.
"""
