"""The media lake listing: extensions, content types and media kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipyard.functions.paths import extension

# Content type served for each lower-cased file extension; anything else is
# application/octet-stream.
CONTENT_TYPES = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "mp4": "video/mp4",
    "html": "text/html; charset=utf-8",
    "css": "text/css; charset=utf-8",
    "js": "application/javascript; charset=utf-8",
    "json": "application/json; charset=utf-8",
    "md": "text/markdown; charset=utf-8",
}

VIDEO_EXTENSIONS = ("mp4", "mov")
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "heic", "heif", "webp")


def content_type(path: Column) -> Column:
    """Content type by lower-cased extension, from a literal lookup map."""
    lookup = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, extension(path)), F.lit("application/octet-stream"))


def media_kind(path: Column) -> Column:
    """'video', 'image' or NULL by lower-cased extension."""
    ext = extension(path)
    return F.when(ext.isin(*VIDEO_EXTENSIONS), F.lit("video")).when(ext.isin(*IMAGE_EXTENSIONS), F.lit("image"))
