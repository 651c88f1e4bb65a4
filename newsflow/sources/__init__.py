"""Readers and writers for the tables the jobs exchange."""

from newsflow.sources.sizing import broadcast_if_small
from newsflow.sources.tables import (
    ARTICLE_SCHEMA,
    COMMENT_SCHEMA,
    CORPUS_SCHEMA,
    read_articles_json,
    read_comments_csv,
    read_labelled_csv,
    read_table,
    table_path,
)

__all__ = [
    "ARTICLE_SCHEMA",
    "COMMENT_SCHEMA",
    "CORPUS_SCHEMA",
    "broadcast_if_small",
    "read_articles_json",
    "read_comments_csv",
    "read_labelled_csv",
    "read_table",
    "table_path",
]
