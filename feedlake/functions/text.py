"""Article text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def article_text(title: Column | str = "title", description: Column | str = "description") -> Column:
    """Title and description joined by one space, skipping null and empty parts.

    Parts are not trimmed, so white-space-only parts stay; with both parts
    skipped the text is empty.
    """
    t = F.col(title) if isinstance(title, str) else title
    d = F.col(description) if isinstance(description, str) else description
    return F.concat_ws(" ", F.nullif(t, F.lit("")), F.nullif(d, F.lit("")))
