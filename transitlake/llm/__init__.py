"""Operators that prepare text corpora, vectors, web pages and chats for language-model training."""
