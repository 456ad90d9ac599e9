"""Unwrapping of landed Q&A API pages into flat item rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Lineage columns kept on raw item rows: the page an item came from.
PAGE_ID, FETCHED_AT = "_page_id", "_fetched_at"


def flat_columns(item_type: T.StructType, prefix: str = "") -> list[Column]:
    """Columns of a record with nested records flattened to ``parent_child``.

    Fields whose names start with 'migrated' are dropped; arrays stay whole.
    A NULL parent gives NULL children.
    """
    out = []
    for f in item_type.fields:
        if f.name.startswith("migrated"):
            continue
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                out.append(F.col(f"{path}.{sub.name}").alias(f"{f.name}_{sub.name}"))
        else:
            out.append(F.col(path).alias(f.name))
    return out


def flat_names(item_type: T.StructType) -> list[str]:
    names = []
    for f in item_type.fields:
        if f.name.startswith("migrated"):
            continue
        if isinstance(f.dataType, T.StructType):
            names.extend(f"{f.name}_{s.name}" for s in f.dataType.fields)
        else:
            names.append(f.name)
    return names


def items_of(pages: DataFrame) -> DataFrame:
    """One row per element of ``items``, with the page id and fetch time."""
    return pages.select(F.col("page_id").alias(PAGE_ID), F.col("fetched_at").alias(FETCHED_AT),
                        F.inline("items"))


def collect_items(pages: DataFrame, lineage: bool = True) -> DataFrame:
    """Flat item rows of landed pages; repeats kept; page columns only as lineage."""
    item_type = pages.schema["items"].dataType.elementType
    rows = items_of(pages)
    cols = flat_columns(item_type)
    if lineage:
        cols = cols + [F.col(PAGE_ID), F.col(FETCHED_AT)]
    return rows.select(*cols)


# Timestamps in landed JSON: ISO 8601 with microseconds and offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def pages_from_json(responses: DataFrame, text: str, page_schema: T.StructType) -> DataFrame:
    """Parse landed API responses kept as JSON text into page rows under a declared schema.

    Fields missing from a response read NULL; fields the schema does not
    name are ignored, so later API fields need a wider schema, not a new
    parser.
    """
    parsed = F.from_json(F.col(text), page_schema, {"mode": "PERMISSIVE", "timestampFormat": JSON_TIMESTAMP_FORMAT})
    return responses.select(parsed.alias("_page")).select("_page.*")
