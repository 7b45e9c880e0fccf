"""Operators that prepare text, chats, embeddings and web archives for training language models.

Each operator reads only the specified columns, so extra columns are safe regardless of their names.
Empty input produces empty output. Nothing else in the library depends on this
package.
"""
