"""Column expressions for formatting personal names and parsing source file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive directory for loaded files, relative to the warehouse, and the suffix added to each archived copy.
ARCHIVE_FOLDER = "archive"
BACKUP_SUFFIX = ".backup"


def full_name(
    last_col: str = "last_name",
    first_col: str = "first_name",
    patronymic_col: str = "patronymic",
) -> Column:
    """Concatenate last name, first name and patronymic (empty if null). Return null if either name is null."""
    space = F.lit(" ")
    return F.concat(
        last_col, space, first_col, space, F.coalesce(patronymic_col, F.lit(""))
    )


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the parent directory with its trailing slash, or an empty string for a top-level file."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def business_date(path: Column | str) -> Column:
    """Parse the date from a file name ending in ``_DDMMYYYY.<extension>``. Return null if missing or invalid."""
    digits = F.regexp_extract(path, r"_([0-9]{4}(?!0000)[0-9]{4})\.[a-z]+\z", 1)
    return F.regexp_replace(digits, "(..)(..)(....)", "$3-$2-$1").try_cast("date")


def backup_path(path: Column | str) -> Column:
    """Return the archive path of a loaded file, relative to the warehouse."""
    return F.concat(F.lit(f"{ARCHIVE_FOLDER}/"), path, F.lit(BACKUP_SUFFIX))
