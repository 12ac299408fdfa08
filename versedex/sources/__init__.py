"""Sources: the lyric tables and folders of text files."""

from versedex.sources.tables import LYRIC_TABLES, load_table
from versedex.sources.text_folder import read_text_folder

__all__ = ["LYRIC_TABLES", "load_table", "read_text_folder"]
