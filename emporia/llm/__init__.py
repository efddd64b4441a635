"""Operators that prepare text corpora, web pages and chats for language-model training."""
