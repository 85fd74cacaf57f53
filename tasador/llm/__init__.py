"""Preparing text corpora for training language models.

Each module holds one operation on a DataFrame of texts, pages, web archives
or chats; ``queries`` applies them to whole tables with production settings.
"""
