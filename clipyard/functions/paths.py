"""Path handling: resolution against the lake root, segments, extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_path(path: Column, base: str) -> Column:
    """Resolve a path the way a shell resolves it against a base folder.

    Relative paths are taken under ``base``; empty and ``.`` segments are
    dropped and ``..`` removes the segment before it. Case and spaces are kept,
    so ``/a/b.MP4 `` stays a different path from ``/a/b.mp4``. NULL and ``''``
    stay as they are (they name no file). Paths that are already clean skip
    the segment walk.
    """
    base = "/" + base.strip("/")
    full = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit(base + "/"), path))
    walked = F.aggregate(
        F.split(full, "/"),
        F.array().cast("array<string>"),
        lambda acc, seg: F.when((seg == "") | (seg == "."), acc)
        .when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(seg))),
    )
    normalised = F.concat(F.lit("/"), F.array_join(walked, "/"))
    clean = path.startswith("/") & ~path.rlike(r"(^|/)\.{1,2}(/|$)|//|/$")
    return (F.when(path.isNull() | (path == ""), path)
            .when(clean, path)
            .otherwise(normalised))


def last_segment(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last ``.`` of the last segment.

    ``''`` when the segment has no dot, or its only dot starts it
    (``.hidden``).
    """
    return F.lower(F.regexp_extract(last_segment(path), r"(?s)^.+\.([^.]*)$", 1))


def non_empty(col: Column) -> Column:
    """True when a text is neither NULL nor empty."""
    return col.isNotNull() & (col != "")
