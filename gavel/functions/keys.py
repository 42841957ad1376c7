"""Keys derived from configuration rows: store names and scope keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in a rating configuration that can change a rating.
SCOPE_FIELDS = (
    "dataset",
    "split",
    "files",
    "layout",
    "rubric",
    "template",
    "model",
    "mode",
    "group_size",
    "temperature",
    "top_p",
    "top_k",
    "max_reply_tokens",
)


def store_name(dataset) -> Column:
    """'ratings_' + the dataset name with every '/' and ':' replaced by '_'."""
    col = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.concat(F.lit("ratings_"), F.translate(col, "/:", "__"))


def scope_key(fields=SCOPE_FIELDS) -> Column:
    """SHA-256 of a canonical JSON of the configuration fields, nulls written out, the file
    list kept in order; equal configurations give equal keys."""
    canonical = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return F.sha2(canonical, 256)
