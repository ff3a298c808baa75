"""Preparing a text corpus for language-model training, as Spark jobs.

Each module holds one operation on tables such as ``documents`` (doc_id,
text, lang, source, n_chars). ``jobs`` has the runnable jobs, functions of
the session and the folder that holds the input tables.
"""
