"""Tag text helpers for the Q&A branch."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Raw tags containing 'java' map to one of these two main tags, tracked or not.
JAVA, JAVASCRIPT = "java", "javascript"
# Label of raw tags that no tracked term occurs in.
UNMATCHED_LABEL = "not_in_top_10"


def tag_text(tags: Column) -> Column:
    """A question's tags joined by ',' (NULL stays NULL)."""
    return F.array_join(tags, ",")


def parse_array_literal(text: Column) -> Column:
    """'{a,b}' to ['a', 'b']; '{}' gives one empty tag."""
    return F.split(F.translate(text, "{}", ""), ",", -1)


def java_override(raw_tag: Column) -> Column:
    """'javascript' or 'java' for raw tags that contain 'java', else NULL."""
    return (F.when(raw_tag.contains(JAVASCRIPT), F.lit(JAVASCRIPT))
             .when(raw_tag.contains(JAVA), F.lit(JAVA)))
