"""Patterns for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code-repository links: a GitHub, Bitbucket or GitLab path, or any
# http(s) host whose name starts with "git.". Matching ignores case, keeps
# the matched text as written and runs to the last allowed character
# (letters, digits, '-', '_', '.', '/'), trailing full stops included.
REPO_URL_PATTERN = (
    r"(?i)github\.com/[a-zA-Z0-9\-_./]+"
    r"|bitbucket\.org/[a-zA-Z0-9\-_./]+"
    r"|gitlab\.com/[a-zA-Z0-9\-_./]+"
    r"|https?://(?:www\.)?git\.[a-zA-Z0-9\-_./]+"
)


def repo_url_matches(text: Column | str) -> Column:
    """All non-overlapping repository links in ``text``, left to right.

    NULL text gives an empty array.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(c, F.lit(REPO_URL_PATTERN), 0),
                      F.array().cast("array<string>"))
