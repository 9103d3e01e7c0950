"""Training-data preparation for language models.

Each module holds one operator over a table of documents, web records or
conversations.  ``jobs`` applies the operators to a folder of tables.
Operators select the columns they need by name, so other columns of the input
never get in the way, and each states what it does with NULLs, empty texts and
repeated rows.
"""
