"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Nothing else in the library imports this
package.
"""
